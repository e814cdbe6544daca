SELECT repo_id, url, languages
FROM repo_sightings
WHERE is_current AND repo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY seq DESC, pos DESC) = 1

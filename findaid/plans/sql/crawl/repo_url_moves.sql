SELECT repo_id, url AS old_url, current_url, count(*) AS sightings, max(fetched_at) AS last_seen_at
FROM (
    SELECT *, first(url) OVER (PARTITION BY repo_id ORDER BY fetched_at DESC, seq DESC, pos DESC) AS current_url
    FROM repo_sightings WHERE repo_id IS NOT NULL AND url IS NOT NULL)
WHERE url != current_url
GROUP BY ALL

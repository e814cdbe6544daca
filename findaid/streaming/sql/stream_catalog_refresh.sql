SELECT * EXCLUDE (pos)
FROM (
    SELECT url, 'repos' AS provider, seq, pos, name, description, license, topics AS tags FROM repo_sightings
    UNION ALL
    SELECT public_url, 'things', seq, pos, name, description, license, tags FROM thing_sightings WHERE kind = 'detail')
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq DESC, pos DESC) = 1

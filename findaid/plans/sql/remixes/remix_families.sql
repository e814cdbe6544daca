WITH RECURSIVE neighbors AS (SELECT src, dst FROM remix_links UNION SELECT dst, src FROM remix_links),
least_seen(url, family) USING KEY (url) AS (
    SELECT url, url FROM (
        SELECT public_url AS url FROM thing_sightings WHERE is_current AND kind = 'detail' AND public_url IS NOT NULL
        UNION SELECT dst FROM remix_links)
    UNION ALL
    SELECT dst, min(least_seen.family)
    FROM least_seen JOIN neighbors ON src = least_seen.url JOIN recurring.least_seen AS known ON known.url = dst
    WHERE least_seen.family < known.family
    GROUP BY dst
)
SELECT url, family, count(*) OVER (PARTITION BY family) AS family_size FROM least_seen

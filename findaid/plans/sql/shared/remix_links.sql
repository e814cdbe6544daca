SELECT DISTINCT public_url AS src, dst
FROM thing_sightings, unnest(ancestors) AS a(dst)
WHERE is_current AND kind = 'detail' AND public_url != dst

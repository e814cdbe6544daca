SELECT pattern_id, permalink, name, facet, page, seq, pos, count(*) OVER (PARTITION BY pattern_id) AS hits
FROM pattern_sightings
WHERE is_current AND kind = 'search'
QUALIFY row_number() OVER (PARTITION BY pattern_id ORDER BY page IS DISTINCT FROM 1, seq, pos) = 1

SELECT day AS snapshot_date, pattern_id, permalink, name, notes, categories, attributes
FROM pattern_sightings
WHERE kind = 'detail' AND (day, pattern_id) IN (SELECT (day, pattern_id) FROM pattern_sightings WHERE kind = 'search')
QUALIFY row_number() OVER (PARTITION BY day, pattern_id ORDER BY seq DESC, pos DESC) = 1

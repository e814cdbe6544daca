SELECT seq, pos, pattern_id, permalink, name, notes, categories, attributes
FROM pattern_sightings
WHERE is_current AND kind = 'detail'

SELECT seq, facet, page, pos, pattern_id, permalink, name FROM pattern_sightings WHERE is_current AND kind = 'search'

SELECT seq, facet, pos, thing_id, url, public_url, name, like_count, tags, tag_slugs
FROM thing_sightings
WHERE is_current AND kind = 'search' AND thing_id IS NOT NULL

SELECT seq, pos, day AS snapshot_date, thing_id, url, public_url, name, like_count, tag_slugs AS tags
FROM thing_sightings
WHERE kind = 'search' AND thing_id IS NOT NULL

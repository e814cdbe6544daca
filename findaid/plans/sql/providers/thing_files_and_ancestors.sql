SELECT seq, thing_id, public_url, files, ancestors
FROM thing_sightings
WHERE is_current AND kind = 'detail' AND thing_id IS NOT NULL

SELECT split_part(url, '?', 1) AS request_key, min(thing_id) AS thing_id, count(*) AS hits, min(seq) AS first_seq
FROM thing_sightings
WHERE is_current AND kind = 'search' AND thing_id IS NOT NULL AND url IS NOT NULL AND split_part(url, '?', 1) NOT IN (
    SELECT split_part(url, '?', 1) FROM usable_responses WHERE is_current AND provider = 'things' AND kind = 'detail')
GROUP BY 1

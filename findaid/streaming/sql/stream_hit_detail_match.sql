SELECT hit.seq, pos, thing_id, detail.seq AS detail_seq,
    epoch_us(detail.fetched_at) - epoch_us(hit.fetched_at) AS wait_micros
FROM thing_sightings AS hit
LEFT JOIN (SELECT * FROM usable_responses WHERE provider = 'things' AND kind = 'detail') AS detail
    ON split_part(detail.url, '?', 1) = split_part(hit.url, '?', 1)
    AND epoch_us(detail.fetched_at) - epoch_us(hit.fetched_at) BETWEEN 0 AND 3600000000
WHERE hit.kind = 'search' AND thing_id IS NOT NULL AND hit.url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hit.seq, pos ORDER BY detail.fetched_at, detail.seq) = 1

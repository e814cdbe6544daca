SELECT provider, id AS item_id, fetched_at AS first_seen_at, seq, facet,
    count(*) OVER (PARTITION BY provider, id) AS sightings
FROM payload_records
WHERE kind = 'search' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider, id ORDER BY fetched_at, seq) = 1

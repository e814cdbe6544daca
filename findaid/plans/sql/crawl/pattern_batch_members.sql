WITH kept AS (
    SELECT * FROM pattern_sightings WHERE is_current AND kind = 'search' AND permalink IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY page IS DISTINCT FROM 1, seq, pos) = 1
)
SELECT permalink, pattern_id, row_number() OVER (ORDER BY page IS DISTINCT FROM 1, seq, pos) AS rank,
    (rank - 1) // 20 AS batch
FROM kept

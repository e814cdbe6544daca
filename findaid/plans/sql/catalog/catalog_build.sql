SELECT * EXCLUDE (provider_rank, seq, pos)
FROM unified_catalog
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY provider_rank, seq, pos) = 1

WITH marked AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY provider, request_key ORDER BY seq) AS is_new
    FROM usable_responses
)
SELECT provider, request_key, version, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS fetches,
    arg_min(fetched_at, seq) AS first_fetched_at
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY provider, request_key ORDER BY seq) AS version FROM marked)
GROUP BY ALL

WITH marked AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_time >= 1800000000 AS opens
    FROM judged_responses
    WHERE kind = 'search' AND facet IS NOT NULL
    WINDOW in_time AS (PARTITION BY provider, facet ORDER BY fetched_at, seq)
)
SELECT provider, facet, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
    count(DISTINCT request_key) FILTER (ok) AS pages, last(ok ORDER BY fetched_at, seq) AS ended_well
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY provider, facet ORDER BY fetched_at, seq) AS run FROM marked)
GROUP BY provider, facet, run

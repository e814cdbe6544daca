SELECT provider, time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, count(*) AS attempts,
    count(*) FILTER (ok) AS usable,
    count(*) FILTER (status_code = 200 AND NOT ok) AS corrupt,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code IS NULL) AS timed_out,
    count(*) FILTER (status_code NOT IN (200, 429)) AS other_errors
FROM judged_responses
GROUP BY ALL

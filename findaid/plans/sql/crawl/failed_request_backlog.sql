SELECT provider, request_key, count(*) AS failures, min(fetched_at) AS failing_since, max(seq) AS last_seq,
    last(status_code ORDER BY seq) AS last_status, good_seq IS NOT NULL AS has_older_answer
FROM (SELECT *, max(seq) FILTER (ok) OVER (PARTITION BY provider, request_key) AS good_seq FROM judged_responses)
WHERE good_seq IS NULL OR seq > good_seq
GROUP BY provider, request_key, good_seq

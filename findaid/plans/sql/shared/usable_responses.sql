-- The usable responses, and whether each is the current answer to its request.
SELECT *, body::JSON AS payload, seq = max(seq) OVER (PARTITION BY provider, request_key) AS is_current
FROM judged_responses
WHERE ok

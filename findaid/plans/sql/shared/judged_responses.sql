-- Every response once, with its UTC date and whether it is usable.
SELECT DISTINCT *, timezone('UTC', fetched_at::TIMESTAMPTZ)::DATE AS day,
    coalesce(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok
FROM responses

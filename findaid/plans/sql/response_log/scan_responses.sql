SELECT seq, provider, kind, request_key, count(id)::INT AS items
FROM usable_responses LEFT JOIN (SELECT seq, id FROM payload_records) USING (seq)
GROUP BY ALL

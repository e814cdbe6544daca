SELECT provider, kind, field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number' END AS json_type,
    count(*) AS records, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT provider, kind, day, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS type
    FROM payload_records
)
GROUP BY ALL

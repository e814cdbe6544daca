WITH chosen AS (
    SELECT seq, pos FROM pattern_sightings
    WHERE kind = 'detail' AND (day, pattern_id) IN (SELECT (snapshot_date, pattern_id) FROM pattern_snapshot_job)
    QUALIFY row_number() OVER (PARTITION BY day, pattern_id ORDER BY seq DESC, pos DESC) = 1
    UNION ALL SELECT seq, pos FROM thing_snapshot_job
), entries AS (
    SELECT provider, seq, pos, day, id, unnest(json_keys(item)) AS field, unnest(item -> '$.*') AS value,
        generate_subscripts(json_keys(item), 1) AS place
    FROM payload_records JOIN chosen USING (seq, pos)
)
SELECT provider, seq, pos, field, day AS snapshot_date, id::BIGINT AS item_id,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
    if(json_type IN ('string', 'boolean'), value ->> '$', NULL) AS text_value,
    if(json_type = 'number', try_cast(value AS DOUBLE), NULL) AS number_value,
    if(json_type IN ('array', 'object'), value::VARCHAR, NULL) AS nested_json
FROM entries
QUALIFY place = max(place) OVER (PARTITION BY seq, pos, field)

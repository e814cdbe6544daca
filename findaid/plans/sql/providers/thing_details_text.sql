WITH details AS (
    SELECT seq, thing_id, [s FOR s IN json_extract(item, '$.details_parts[*]') IF json_type(s) != 'NULL'] AS parts
    FROM thing_sightings
    WHERE is_current AND kind = 'detail' AND thing_id IS NOT NULL
), texts AS (
    SELECT seq, place, '<h2>' || coalesce(part ->> 'name', '') || '</h2>' || chr(10) || coalesce(array_to_string(
        [coalesce(f[2], '') FOR f IN list_zip(json_keys(part), part ->> '$.*') IF f[1] != 'type'], chr(10)), '') AS text
    FROM (SELECT seq, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM details)
)
SELECT seq, thing_id, count(text)::INT AS sections, string_agg(text, chr(10) ORDER BY place) AS details_text
FROM details LEFT JOIN texts USING (seq)
GROUP BY seq, thing_id

-- The rows of a table with the pieces of their description and all web tokens, stop words included.
SELECT *,
    [p FOR p IN regexp_split_to_array(lower(coalesce(description, '')), '[\t-\r\x{85}\p{Z}-]') IF p != ''] AS pieces,
    [t FOR t IN [regexp_replace(p, '^[^a-z0-9_]+|[^a-z0-9_]+$', '', 'g') FOR p IN pieces] IF t != ''] AS all_tokens
FROM $1

-- Pattern hits and details that have an id.
SELECT seq, pos, kind, facet, page, day, is_current, id::BIGINT AS pattern_id,
    item ->> 'permalink' AS permalink,
    item ->> 'name' AS name,
    item ->> 'notes' AS notes,
    nullif([c FOR c IN item ->> '$.pattern_categories[*].name' IF c IS NOT NULL], []) AS categories,
    nullif([a FOR a IN item ->> '$.pattern_attributes[*].permalink' IF a IS NOT NULL], []) AS attributes
FROM payload_records
WHERE provider = 'patterns' AND id IS NOT NULL

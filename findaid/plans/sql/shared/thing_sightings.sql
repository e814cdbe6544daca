-- Thing hits and details, also those without an id.
SELECT seq, pos, kind, facet, day, fetched_at, is_current, item, id::BIGINT AS thing_id,
    item ->> 'url' AS url,
    item ->> 'public_url' AS public_url,
    item ->> 'name' AS name,
    item ->> 'description' AS description,
    item ->> 'license' AS license,
    (item ->> 'like_count')::BIGINT AS like_count,
    nullif([t FOR t IN item ->> '$.tags[*].name' IF t IS NOT NULL], []) AS tags,
    nullif([t FOR t IN item ->> '$.tags[*].tag' IF t IS NOT NULL], []) AS tag_slugs,
    nullif([f FOR f IN item ->> '$.zip_data.*[*].url' IF f IS NOT NULL], []) AS files,
    nullif([a FOR a IN item ->> '$.ancestors[*].public_url' IF a IS NOT NULL], []) AS ancestors
FROM payload_records
WHERE provider = 'things'

-- The first request of each saved search in a table.
WITH encoded AS (
    SELECT *, [replace(url_encode(p.name) || '=' || url_encode(p.value), '%20', '+')
        FOR p IN params IF p.name IS NOT NULL AND p.value IS NOT NULL] AS pairs
    FROM $1
)
SELECT facet, provider, if(len(pairs) > 0, base_url || '?' || array_to_string(pairs, '&'), base_url) AS url,
    if(provider = 'repos', facet || '-None', url) AS request_key
FROM encoded

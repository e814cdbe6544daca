-- Every value of every body, by its place: its path with `*` for each index, and for each key of a map.
WITH located AS (
    SELECT seq, provider, kind, request_key, fetched_at, node.id, node.parent, node.value, node.type,
        replace(node.fullkey, '"', '') AS path,
        regexp_replace(
            regexp_replace(node.fullkey, '^\$\.(patterns|zip_data)\.("[^"]*"|[^.\[]*)', '$.\1.*'),
            '\[\d+\]', '[*]', 'g') AS place
    FROM usable_responses, json_tree(payload) AS node),
declared AS (
    SELECT endpoint, expected, prefix || unnest(string_split(places, ' ')) AS place
    FROM (VALUES
        ('repos search', 'struct', '$.data', ' .search .search.pageInfo .search.edges[*] .search.edges[*].node'),
        ('repos search', 'array', '$.data.search.', 'edges'),
        ('repos search', 'bigint', '$.data.search.', 'repositoryCount'),
        ('repos search', 'boolean', '$.data.search.', 'pageInfo.hasNextPage'),
        ('repos search', 'struct', '$.data.search.edges[*].node.',
            'object licenseInfo issues pullRequests fundingLinks[*] languages languages.nodes[*] repositoryTopics'),
        ('repos search', 'struct', '$.data.search.edges[*].node.repositoryTopics.edges[*]', ' .node .node.topic'),
        ('repos search', 'array', '$.data.search.edges[*].node.',
            'fundingLinks languages.nodes repositoryTopics.edges'),
        ('repos search', 'bigint', '$.data.search.edges[*].node.',
            'stargazerCount forkCount issues.totalCount pullRequests.totalCount'),
        ('repos search', 'timestamp', '$.data.search.edges[*].node.', 'updatedAt'),
        ('patterns search', 'struct', '$.', 'paginator patterns[*]'),
        ('patterns search', 'array', '$.', 'patterns'),
        ('patterns search', 'int', '$.paginator.', 'page page_count'),
        ('patterns search', 'bigint', '$.', 'paginator.results patterns[*].id'),
        ('patterns detail', 'bigint', '$.patterns.*.', 'id'),
        ('patterns detail', 'map', '$.', 'patterns'),
        ('patterns detail', 'struct', '$.patterns.*', ' .pattern_categories[*] .pattern_attributes[*]'),
        ('patterns detail', 'array', '$.patterns.*.', 'pattern_categories pattern_attributes'),
        ('things search', 'struct', '$.', 'hits[*] hits[*].tags[*]'),
        ('things search', 'array', '$.', 'hits hits[*].tags'),
        ('things search', 'bigint', '$.', 'total hits[*].id hits[*].like_count'),
        ('things detail', 'struct', '$.', 'tags[*] ancestors[*] zip_data.*[*]'),
        ('things detail', 'array', '$.', 'tags ancestors zip_data.* details_parts'),
        ('things detail', 'map', '$.', 'zip_data details_parts[*]'),
        ('things detail', 'bigint', '$.', 'id')
    ) AS types(endpoint, expected, prefix, places)),
map_records AS (
    SELECT seq, id, row_number() OVER (PARTITION BY seq ORDER BY id) - 1 AS pos
    FROM located
    WHERE place = '$.patterns.*')
SELECT located.seq, provider, kind, request_key, fetched_at,
    CASE endpoint
        WHEN 'things detail' THEN 0
        WHEN 'patterns detail' THEN map_records.pos
        ELSE nullif(regexp_extract(path, '\[(\d+)\]', 1), '')::BIGINT
    END::INT AS pos,
    path, expected,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(type) ELSE 'number'
    END AS found,
    value ->> '$' AS value
FROM located
JOIN declared ON endpoint = provider || ' ' || kind AND declared.place = located.place
ASOF LEFT JOIN map_records ON located.seq = map_records.seq AND located.id >= map_records.id
WHERE type != 'NULL' AND NOT CASE expected
    WHEN 'array' THEN type = 'ARRAY'
    WHEN 'boolean' THEN type = 'BOOLEAN'
    WHEN 'bigint' THEN type LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL
    WHEN 'int' THEN type LIKE '%BIGINT' AND try_cast(value AS INT) IS NOT NULL
    WHEN 'timestamp' THEN type LIKE '%BIGINT' OR try_cast(value ->> '$' AS TIMESTAMPTZ) IS NOT NULL
    ELSE type = 'OBJECT'
END

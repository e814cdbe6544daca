WITH tokenless AS (
    SELECT * REPLACE ([p FOR p IN params IF p.name != 'access_token'] AS params) FROM crawl_facets
), undetailed AS (
    SELECT pattern_id, (row_number() OVER (ORDER BY pattern_id) - 1) // 50 AS batch
    FROM (SELECT DISTINCT pattern_id FROM pattern_compact WHERE NOT has_detail)
), candidates AS (
    SELECT provider, request_key, 1 AS step FROM first_pages_of(tokenless)
    UNION ALL SELECT 'repos', request_key, 2 FROM repo_cursor_frontier
    UNION ALL SELECT 'patterns', request_key, 2 FROM pattern_page_fanout
    UNION ALL SELECT 'things', request_key, 2 FROM thing_page_fanout
    UNION ALL SELECT 'things', request_key, 3 FROM pending_thing_details
    UNION ALL
    SELECT 'patterns', 'https://api.patterns.example/patterns.json?ids='
        || string_agg(pattern_id::VARCHAR, '+' ORDER BY pattern_id), 3
    FROM undetailed GROUP BY batch
)
SELECT provider, request_key, ['first_page', 'next_page', 'detail'][min(step)] AS stage
FROM candidates ANTI JOIN usable_responses USING (provider, request_key)
GROUP BY provider, request_key

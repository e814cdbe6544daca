-- The current repository search pages that belong to a saved search.
SELECT seq, facet, after_cursor,
    CASE WHEN (payload ->> '$.data.search.pageInfo.hasNextPage') = 'true'
        THEN payload ->> '$.data.search.pageInfo.endCursor' END AS next_cursor
FROM usable_responses
WHERE is_current AND provider = 'repos' AND kind = 'search' AND facet IS NOT NULL

WITH answers AS (SELECT * FROM usable_responses WHERE is_current AND provider = 'patterns'),
later AS (
    SELECT seq, facet, request_key AS first_key,
        unnest(range(2, (payload ->> '$.paginator.page_count')::INT + 1)) AS page
    FROM answers
    WHERE kind = 'search' AND (payload ->> '$.paginator.page') = '1'
)
SELECT seq AS first_seq, page::INT AS page, facet, first_key || '&page=' || page AS request_key,
    first_key || '&page=' || page IN (SELECT request_key FROM answers) AS landed
FROM later

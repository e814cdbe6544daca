WITH answers AS (
    SELECT request_key, (payload ->> 'total')::BIGINT AS total
    FROM usable_responses WHERE is_current AND provider = 'things'
), numbered AS (
    SELECT facet, base_url,
        unnest(generate_series(1, coalesce(max_pages, if(total >= 0, total // 30 + 1, 1))))::INT AS page
    FROM crawl_facets LEFT JOIN answers ON request_key = base_url || '?per_page=30&page=1&type=thing'
    WHERE provider = 'things'
)
SELECT *, request_key IN (SELECT request_key FROM answers) AS landed
FROM (SELECT facet, page, base_url || '?per_page=30&page=' || page || '&type=thing' AS request_key FROM numbered)

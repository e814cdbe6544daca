WITH totals AS (
    SELECT provider, facet, count(*) AS landed, arg_max(CASE provider
        WHEN 'repos' THEN payload ->> '$.data.search.repositoryCount'
        WHEN 'patterns' THEN payload ->> '$.paginator.results'
        WHEN 'things' THEN payload ->> 'total' END, seq)::BIGINT AS reported
    FROM usable_responses WHERE is_current AND kind = 'search' GROUP BY ALL
), finds AS (
    SELECT provider, facet, count(DISTINCT id) AS items, count(DISTINCT id) FILTER (finders = 1) AS own_items
    FROM (
        SELECT *, count(DISTINCT facet) OVER (PARTITION BY provider, id) AS finders
        FROM payload_records WHERE is_current AND kind = 'search')
    GROUP BY ALL
)
SELECT facet, provider, coalesce(landed, 0) AS pages, reported, coalesce(items, 0) AS found,
    coalesce(own_items, 0) AS exclusive, if(reported > 0, found / reported, NULL) AS coverage
FROM crawl_facets LEFT JOIN totals USING (facet, provider) LEFT JOIN finds USING (facet, provider)

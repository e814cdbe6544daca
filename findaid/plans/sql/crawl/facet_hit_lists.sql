SELECT facet, provider, list(id ORDER BY seq, pos) FILTER (id IS NOT NULL) AS item_ids
FROM crawl_facets LEFT JOIN (SELECT * FROM payload_records WHERE is_current AND kind = 'search') USING (facet, provider)
GROUP BY facet, provider

SELECT DISTINCT facet, next_cursor, facet || '-' || next_cursor AS request_key, pages_landed
FROM (SELECT *, count(*) OVER (PARTITION BY facet) AS pages_landed FROM repo_pages) AS offering
LEFT JOIN crawl_facets USING (facet)
WHERE next_cursor IS NOT NULL AND pages_landed < coalesce(max_pages, 20)
    AND NOT EXISTS (
        FROM repo_pages AS later WHERE later.facet = offering.facet AND later.after_cursor = offering.next_cursor
    )

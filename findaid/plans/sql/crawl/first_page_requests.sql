SELECT * FROM first_pages_of(crawl_facets)

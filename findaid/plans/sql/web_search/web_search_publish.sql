SELECT url, row_number() OVER (ORDER BY weight DESC, url) AS rank, weight AS score, description
FROM web_postings_of(catalog_build) JOIN catalog_build USING (url)
WHERE term = 'bottl'

WITH texts AS (SELECT url AS doc, description FROM first_listings)
SELECT doc AS url, term, count(*) AS tf FROM keyword_terms(texts) GROUP BY ALL

WITH texts AS (SELECT row_id AS doc, description FROM listings)
SELECT token, term AS stem, count(*) AS occurrences FROM keyword_terms(texts) GROUP BY ALL

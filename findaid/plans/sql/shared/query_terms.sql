WITH texts AS (SELECT query_id AS doc, query_text AS description FROM keyword_queries)
SELECT DISTINCT doc AS query_id, term FROM keyword_terms(texts)

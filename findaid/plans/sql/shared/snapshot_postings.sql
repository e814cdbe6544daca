WITH uses AS (SELECT * FROM keyword_terms(newest_corpus))
SELECT *, doc.url, doc.field, doc.row_id FROM weighted_postings(newest_corpus, uses)

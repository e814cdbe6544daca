-- The web index of a table with one row per url.
WITH texts AS (SELECT url AS doc, description FROM $1 WHERE description IS NOT NULL),
token_lists AS (SELECT doc, description, all_tokens FROM web_token_lists(texts)),
uses AS (SELECT * FROM stemmed_tokens(token_lists))
SELECT term, doc AS url, tf, df, web_weight AS weight FROM weighted_postings(texts, uses)

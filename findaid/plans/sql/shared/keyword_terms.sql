-- One row per use of a keyword term, for a table of doc and description.
WITH token_lists AS (SELECT doc, description, all_tokens FROM keyword_token_lists($1))
SELECT * FROM stemmed_tokens(token_lists)

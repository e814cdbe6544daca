-- The clauses without a wildcard, with the stem of their term.
WITH words AS (
    SELECT * EXCLUDE (term), lower(term) AS token FROM search_clauses WHERE term != '' AND term NOT LIKE '%*%'
)
SELECT * FROM porter_stems(words)

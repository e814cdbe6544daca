-- Each clause with every indexed term that it stands for.
SELECT clause_id, search_id, matched_term AS term, coalesce(presence, '') AS presence, coalesce(boost, 1) AS boost
FROM (
    SELECT clause_id, matched_term FROM search_wildcard
    UNION ALL SELECT clause_id, matched_term FROM search_fuzzy
    UNION ALL SELECT clause_id, term FROM stemmed_clauses JOIN web_vocabulary USING (term) WHERE coalesce(edits, 0) < 1
) JOIN search_clauses USING (clause_id)

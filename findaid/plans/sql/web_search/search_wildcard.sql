SELECT clause_id, known.term AS matched_term, search_id, df
FROM search_clauses AS clause
JOIN web_vocabulary AS known
    ON known.term LIKE replace(regexp_replace(lower(clause.term), '[%_!]', '!\0', 'g'), '*', '%') ESCAPE '!'
WHERE clause.term LIKE '%*%'

WITH searches AS (
    SELECT search_id, count(*) FILTER (presence = 'required') AS required,
        count(*) = count(*) FILTER (presence = 'prohibited') AS only_prohibits
    FROM search_clauses WHERE term != '' GROUP BY search_id
), met AS (SELECT DISTINCT search_id, url, clause_id, presence FROM clause_terms JOIN web_index_build USING (term))
SELECT search_id, url, count(clause_id)::INT AS clauses_met
FROM searches JOIN first_listings ON description IS NOT NULL LEFT JOIN met USING (search_id, url)
GROUP BY search_id, url, required, only_prohibits
HAVING count(*) FILTER (presence = 'required') = required AND count(*) FILTER (presence = 'prohibited') = 0
    AND (clauses_met > 0 OR only_prohibits)

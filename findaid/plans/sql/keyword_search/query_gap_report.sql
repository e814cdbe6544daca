WITH vocabulary AS (SELECT term AS suggestion, count(*) AS suggestion_df FROM listing_terms GROUP BY term),
gaps AS (SELECT term, count(*) AS query_count FROM query_terms ANTI JOIN listing_terms USING (term) GROUP BY term)
SELECT term, query_count, suggestion, levenshtein(term, suggestion)::INT AS distance, suggestion_df
FROM gaps LEFT JOIN vocabulary ON levenshtein(term, suggestion) <= 2
QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, suggestion_df DESC, suggestion) = 1

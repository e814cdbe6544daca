SELECT query_id, url, field, row_id, sum(keyword_weight) AS score
FROM snapshot_postings JOIN query_terms USING (term)
GROUP BY ALL

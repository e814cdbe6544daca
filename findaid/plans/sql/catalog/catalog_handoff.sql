WITH stacked AS (SELECT * FROM unified_catalog),
documents AS (SELECT * FROM catalog_build),
postings AS (SELECT * FROM web_postings_of(documents))
SELECT 'hosts' AS job, host AS subject, listing_rows AS total, NULL AS best_url, NULL AS best_score
FROM host_counts_of(stacked)
UNION ALL SELECT 'tags', tag, occurrences, NULL, NULL FROM tag_counts_of(stacked)
UNION ALL
SELECT 'search', query_id::VARCHAR, count(url), arg_min(url, rank), arg_min(score, rank)
FROM keyword_queries LEFT JOIN web_ranks_in(postings) USING (query_id)
GROUP BY query_id

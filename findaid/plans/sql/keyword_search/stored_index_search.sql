WITH best AS (SELECT query_id, url, max(score) AS score FROM keyword_scores GROUP BY ALL)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, url, field, row_id))::INT AS rank,
    url, field, row_id, description, score
FROM newest_corpus JOIN best USING (url)
QUALIFY rank <= 10

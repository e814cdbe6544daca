WITH best AS (SELECT url, max(keyword_weight) AS score FROM snapshot_postings WHERE term = 'hat' GROUP BY url)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, url, field, row_id))::INT AS rank, url, field, row_id,
    description, score
FROM newest_corpus JOIN best USING (url)
QUALIFY rank <= 10

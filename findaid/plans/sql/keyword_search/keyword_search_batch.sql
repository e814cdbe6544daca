WITH best AS (
    SELECT * FROM keyword_scores WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, url ORDER BY round(score, 6) DESC, field, row_id) = 1
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, url))::INT AS rank,
    url, field, row_id, score
FROM best
QUALIFY rank <= 10

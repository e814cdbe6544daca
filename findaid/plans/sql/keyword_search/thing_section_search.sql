WITH texts AS (
    SELECT seq AS doc, thing_id, replace(replace(details_text, '<h2>', ' '), '</h2>', ' ') AS description
    FROM thing_details_text
), uses AS (SELECT * FROM keyword_terms(texts)),
scored AS (
    SELECT query_id, thing_id, doc AS seq, sum(keyword_weight) AS score
    FROM weighted_postings(texts, uses) JOIN query_terms USING (term) JOIN texts USING (doc)
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, thing_id, seq))::INT AS rank,
    thing_id, seq, score
FROM scored
QUALIFY rank <= 10

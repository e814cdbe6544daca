WITH texts AS (SELECT doc_id AS doc, text AS description FROM documents),
uses AS (
    SELECT * FROM (SELECT doc, unnest(all_tokens) AS term FROM keyword_token_lists(texts))
    WHERE term NOT IN ('the', 'and', 'of', 'to', 'a', 'in', 'is')
), scored AS (
    SELECT doc AS doc_id, sum(keyword_weight) AS score FROM weighted_postings(texts, uses)
    WHERE term IN ('anea', 'thble', 'erwh')
    GROUP BY doc
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, doc_id))::INT AS rank, doc_id, score
FROM scored QUALIFY rank <= 10

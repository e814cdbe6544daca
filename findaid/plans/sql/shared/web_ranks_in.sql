-- All matches of every plain query in a web index.
WITH typed AS (SELECT query_id, query_text AS description FROM keyword_queries),
words AS (SELECT query_id, unnest(pieces) AS token FROM web_token_lists(typed)),
boosts AS (
    SELECT query_id, term, count(*) AS boost, sqrt(sum(count(*) * count(*)) OVER (PARTITION BY query_id)) AS norm
    FROM porter_stems(words) JOIN (SELECT DISTINCT term FROM $1) USING (term)
    GROUP BY query_id, term
)
SELECT query_id, url, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, url) AS rank, score
FROM (
    SELECT query_id, url, sum(boost * weight) / norm AS score
    FROM boosts JOIN $1 USING (term) GROUP BY query_id, url, norm
)

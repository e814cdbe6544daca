WITH details AS (SELECT *, seq AS doc FROM thing_sightings WHERE kind = 'detail' AND thing_id IS NOT NULL),
wanted AS (SELECT *, count(*) OVER (PARTITION BY query_id) AS needed FROM query_terms),
matching AS (
    SELECT query_id, doc FROM keyword_terms(details) JOIN wanted USING (term)
    GROUP BY query_id, doc, needed
    HAVING count(DISTINCT term) = needed
)
SELECT query_id, thing_id, seq, fetched_at, public_url
FROM matching JOIN details USING (doc)
QUALIFY seq = min(seq) OVER (PARTITION BY query_id, thing_id)

WITH matching AS (
    SELECT query_id, url, count(*) OVER (PARTITION BY query_id) AS matches
    FROM listing_terms JOIN query_terms USING (term)
    GROUP BY query_id, url
), counted AS (
    SELECT query_id, tag, count(DISTINCT url) AS tagged, matches
    FROM matching JOIN (SELECT url, lower(unnest(tags)) AS tag FROM first_listings) USING (url)
    WHERE tag IS NOT NULL
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY tagged DESC, tag))::INT AS rank, tag, tagged,
    matches
FROM counted
QUALIFY rank <= 10

WITH RECURSIVE nodes AS (
    SELECT url, count(*) FILTER (incoming) AS direct_remixes, count(*) FILTER (NOT incoming) AS sources,
        count(*) OVER () AS n
    FROM (SELECT src AS url, false AS incoming FROM remix_links UNION ALL SELECT dst, true FROM remix_links)
    GROUP BY url
), scores(iteration, url, sources, score) AS (
    SELECT 0, url, sources, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, url, nodes.sources,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(nodes.sources = 0, score, 0)) OVER () / n)
    FROM scores JOIN nodes USING (url) LEFT JOIN (
        SELECT dst AS url, sum(score / sources) AS received
        FROM scores JOIN remix_links ON src = scores.url GROUP BY dst
    ) USING (url)
    WHERE iteration < 20
)
SELECT url, direct_remixes, score AS influence FROM scores JOIN nodes USING (url) WHERE iteration = 20

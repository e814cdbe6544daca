WITH tagged AS (
    SELECT DISTINCT url, lower(written) AS tag FROM first_listings, unnest(tags) AS t(written) WHERE written IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS support FROM tagged)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together,
    count(*) * (SELECT count(DISTINCT url) FROM tagged) / (a.support * b.support) AS lift
FROM counted AS a JOIN counted AS b ON a.url = b.url AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.support, b.support
HAVING count(*) >= 2

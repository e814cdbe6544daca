WITH RECURSIVE reach(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM remix_links
    UNION ALL
    SELECT DISTINCT reach.src, link.dst, hops + 1
    FROM reach JOIN remix_links AS link ON link.src = reach.dst
    WHERE reach.src != link.dst
        AND NOT EXISTS (FROM recurring.reach AS known WHERE known.src = reach.src AND known.dst = link.dst)
)
SELECT src AS url, dst AS ancestor_url, hops AS generations, dst NOT IN (SELECT src FROM remix_links) AS is_origin
FROM reach

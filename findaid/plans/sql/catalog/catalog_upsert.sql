WITH kept AS (SELECT url, provider, name, description, stargazer_count, fork_count, license, tags FROM first_listings)
SELECT url, CASE
    WHEN url NOT IN (SELECT url FROM kept) THEN 'inserted'
    WHEN url IN (SELECT url FROM (SELECT * FROM kept INTERSECT SELECT * FROM catalog_build)) THEN 'unchanged'
    ELSE 'updated' END AS action, * EXCLUDE (url)
FROM catalog_build
UNION ALL
SELECT url, 'kept', * EXCLUDE (url) FROM kept ANTI JOIN catalog_build USING (url)

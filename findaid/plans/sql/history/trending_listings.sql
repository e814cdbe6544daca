WITH observed AS (
    SELECT * FROM (
        SELECT 'repos' AS provider, url, stargazer_count AS n, snapshot_date, row_id FROM repo_snapshots
        UNION ALL SELECT 'things', public_url, like_count, snapshot_date, row_id FROM thing_snapshots)
    WHERE url IS NOT NULL AND n IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY provider, url, snapshot_date)
), gains AS (
    SELECT provider, url, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
        arg_max(n, snapshot_date) - arg_min(n, snapshot_date) AS gain, gain / (last_date - first_date) AS daily_gain
    FROM observed GROUP BY provider, url HAVING gain > 0
)
SELECT provider, (row_number() OVER (PARTITION BY provider ORDER BY daily_gain DESC, url))::INT AS rank,
    * EXCLUDE (provider)
FROM gains
QUALIFY rank <= 100

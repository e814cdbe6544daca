WITH dates AS (
    SELECT snapshot_date, row_number() OVER in_order AS day_number, lead(snapshot_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM repo_snapshots)
    WINDOW in_order AS (ORDER BY snapshot_date)
), states AS (
    SELECT * FROM repo_snapshots JOIN dates USING (snapshot_date) WHERE url IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_date, url)
), runs AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY url, description, readme, topics ORDER BY day_number) AS run
    FROM states
)
SELECT url, min(snapshot_date) AS valid_from, last(next_date ORDER BY day_number) AS valid_to,
    count(*)::INT AS snapshots,
    description, topics
FROM runs
GROUP BY url, description, readme, topics, run

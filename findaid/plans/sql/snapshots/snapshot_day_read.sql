WITH counts AS (
    SELECT snapshot_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_id, snapshot_date)))
    FROM repo_snapshots
    GROUP BY snapshot_date
)
SELECT snapshot_date, column_name, filled > 0 AS stored, row_count, filled
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (snapshot_date, row_count)) INTO NAME column_name VALUE filled)

SELECT 'readme' AS field, row_id, snapshot_date, url, readme AS description FROM repo_snapshots
UNION ALL
SELECT 'description', row_id, snapshot_date, url, description FROM repo_snapshots
UNION ALL
SELECT 'notes', row_id, snapshot_date, 'https://www.patterns.example/library/' || permalink, notes
FROM pattern_snapshots

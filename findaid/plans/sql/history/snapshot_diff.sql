WITH states AS (
    SELECT * FROM pattern_snapshots WHERE pattern_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_date, pattern_id)
), steps AS (
    SELECT snapshot_date AS today, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM pattern_snapshots)
    QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT today, pattern_id, previous_date,
        CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed' ELSE 'edited' END AS change,
        concat_ws(',',
            if(a.name IS DISTINCT FROM b.name, 'name', NULL),
            if(a.notes IS DISTINCT FROM b.notes, 'notes', NULL),
            if(a.pattern_attributes IS DISTINCT FROM b.pattern_attributes, 'pattern_attributes', NULL),
            if(a.pattern_categories IS DISTINCT FROM b.pattern_categories, 'pattern_categories', NULL),
            if(a.permalink IS DISTINCT FROM b.permalink, 'permalink', NULL)) AS differing
    FROM (SELECT * FROM states JOIN steps ON snapshot_date = previous_date) AS a
    FULL JOIN (SELECT * FROM states JOIN steps ON snapshot_date = today) AS b USING (today, previous_date, pattern_id)
)
SELECT today AS snapshot_date, pattern_id, previous_date, change,
    if(change = 'edited', differing, NULL) AS changed_fields
FROM compared
WHERE change != 'edited' OR differing != ''

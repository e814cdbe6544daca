WITH marked AS (SELECT *, max(day) OVER (ORDER BY seq) > day AS late FROM judged_responses),
sizes AS (SELECT seq, count(*) AS hits FROM thing_snapshot_job GROUP BY seq)
SELECT day AS snapshot_date, count(*) FILTER (late) AS late_responses, bool_or(late) AS rewritten,
    coalesce(sum(hits) FILTER (NOT late), 0)::BIGINT AS rows_before, coalesce(sum(hits), 0)::BIGINT AS rows_after
FROM marked LEFT JOIN sizes USING (seq)
WHERE ok AND provider = 'things' AND kind = 'search'
GROUP BY day

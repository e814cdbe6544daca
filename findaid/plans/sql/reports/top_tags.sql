SELECT (row_number() OVER (ORDER BY count(*) DESC, tag))::INT AS rank, tag, count(*) AS occurrences
FROM (SELECT lower(unnest(tags)) AS tag FROM unified_catalog)
GROUP BY tag
QUALIFY rank <= 100

SELECT lower(written) AS tag, count(*) AS occurrences, count(DISTINCT provider) AS providers
FROM $1, unnest(tags) AS t(written)
WHERE written IS NOT NULL
GROUP BY tag

SELECT left(term, width) AS prefix, term, df,
    row_number() OVER (PARTITION BY left(term, width) ORDER BY df DESC, term) AS rank
FROM (SELECT *, unnest([1, 2, 3]) AS width FROM web_vocabulary)
WHERE width <= len(term)

SELECT place // 50 AS batch,
    'https://api.patterns.example/patterns.json?ids='
        || string_agg(pattern_id::VARCHAR, '+' ORDER BY place) AS request_key
FROM (SELECT *, row_number() OVER (ORDER BY page IS DISTINCT FROM 1, seq, pos) - 1 AS place FROM pattern_first_hits)
GROUP BY batch
HAVING count(*) = 50 AND batch < 3

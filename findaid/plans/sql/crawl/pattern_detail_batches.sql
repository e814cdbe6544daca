SELECT batch, count(*)::INT AS id_count,
    'https://api.patterns.example/patterns.json?ids='
        || string_agg(pattern_id::VARCHAR, '+' ORDER BY rank) AS request_key
FROM pattern_batch_members
GROUP BY batch

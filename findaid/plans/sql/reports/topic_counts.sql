SELECT topic, count(*) AS occurrences, count(DISTINCT repo_id) AS repositories
FROM repo_compact, unnest(topics) AS t(topic)
GROUP BY topic

SELECT topic, count(*) AS occurrences
FROM repo_sightings, unnest(topics) AS t(topic)
WHERE seq IN (SELECT max(seq) FROM usable_responses WHERE provider = 'repos' AND kind = 'search' GROUP BY request_key)
GROUP BY topic

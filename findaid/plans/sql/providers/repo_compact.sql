SELECT seq, pos, facet, repo_id, url, description, coalesce(readme, '') AS readme, license, stargazer_count, fork_count,
    issues, pull_requests, topics
FROM repo_sightings
WHERE is_current

SELECT seq, pos, day AS snapshot_date, url, description, readme, stargazer_count, fork_count, issues, pull_requests,
    updated_at, topics
FROM repo_sightings

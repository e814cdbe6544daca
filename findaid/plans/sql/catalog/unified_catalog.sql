SELECT 0 AS provider_rank, seq, pos, url, 'repos' AS provider, name, description, stargazer_count, fork_count, license,
    topics AS tags
FROM repo_sightings WHERE is_current
UNION ALL SELECT 1, seq, 0, public_url, 'things', name, description, NULL, NULL, license, tags FROM thing_compact
UNION ALL SELECT 2, seq, pos, url, 'patterns', name, notes, NULL, NULL, NULL, tags FROM pattern_compact

SELECT 'repos' AS provider, row_id, snapshot_date, url, regexp_extract(url, '[^/]*$') AS name, description,
    stargazer_count, NULL::BIGINT AS like_count, topics AS tags
FROM repo_snapshots
UNION ALL
SELECT 'things', row_id, snapshot_date, public_url, name, NULL, NULL, like_count, tags FROM thing_snapshots
UNION ALL
SELECT 'patterns', row_id, snapshot_date, 'https://www.patterns.example/library/' || permalink, name, notes, NULL, NULL,
    nullif(list_concat([c.name FOR c IN pattern_categories IF c.name IS NOT NULL],
        [replace(a.permalink, '-', ' ') FOR a IN pattern_attributes IF a.permalink IS NOT NULL]), [])
FROM pattern_snapshots

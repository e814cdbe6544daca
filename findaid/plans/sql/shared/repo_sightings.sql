SELECT seq, pos, facet, day, fetched_at, is_current, id AS repo_id,
    item ->> 'url' AS url,
    regexp_extract(item ->> 'url', '[^/]*$') AS name,
    item ->> 'description' AS description,
    item ->> '$.object.text' AS readme,
    item ->> '$.licenseInfo.name' AS license,
    (item ->> 'stargazerCount')::BIGINT AS stargazer_count,
    (item ->> 'forkCount')::BIGINT AS fork_count,
    (item ->> '$.issues.totalCount')::BIGINT AS issues,
    (item ->> '$.pullRequests.totalCount')::BIGINT AS pull_requests,
    (item ->> 'updatedAt')::TIMESTAMPTZ AS updated_at,
    nullif([t FOR t IN item ->> '$.repositoryTopics.edges[*].node.topic.name' IF t IS NOT NULL], []) AS topics,
    [l FOR l IN item ->> '$.languages.nodes[*].name' IF l IS NOT NULL] AS languages
FROM payload_records
WHERE provider = 'repos'

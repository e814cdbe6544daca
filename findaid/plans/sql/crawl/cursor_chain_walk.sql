WITH RECURSIVE walk(seq, facet, next_cursor, page_number) USING KEY (seq) AS (
    SELECT seq, facet, next_cursor, 1 FROM repo_pages WHERE after_cursor IS NULL
    UNION ALL
    SELECT DISTINCT later.seq, later.facet, later.next_cursor, page_number + 1
    FROM walk JOIN repo_pages AS later ON later.facet = walk.facet AND later.after_cursor = walk.next_cursor
    WHERE later.seq NOT IN (SELECT seq FROM recurring.walk)
)
SELECT seq, repo_pages.facet, page_number,
    (SELECT count(*) FROM repo_sightings WHERE repo_sightings.seq = repo_pages.seq)::INT AS repositories
FROM repo_pages LEFT JOIN walk USING (seq)

WITH compared AS (
    SELECT *, first(row_id) OVER same_url AS first_id, content IS DISTINCT FROM first(content) OVER same_url AS differs
    FROM (SELECT *, (provider, name, description, stargazer_count, fork_count, license, tags) AS content FROM listings)
    WINDOW same_url AS (PARTITION BY url ORDER BY row_id)
)
SELECT row_id, provider, url,
    CASE WHEN url IS NULL THEN 'null_url' WHEN row_id != first_id THEN 'repeated_url'
        WHEN description IS NULL THEN 'null_description' END AS reason,
    if(reason = 'repeated_url', first_id, NULL) AS kept_row_id, if(reason = 'repeated_url', differs, NULL) AS conflicts
FROM compared
WHERE reason IS NOT NULL

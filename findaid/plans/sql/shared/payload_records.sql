-- Every non-null record of every usable response, with its position in the page.
WITH listed AS (
    SELECT * EXCLUDE (url, body, payload), (payload ->> '$.paginator.page')::INT AS page,
        CASE provider || ' ' || kind
            WHEN 'repos search' THEN [e.node FOR e IN json_extract(payload, '$.data.search.edges[*]')]
            WHEN 'patterns search' THEN payload -> '$.patterns[*]'
            WHEN 'patterns detail' THEN payload -> '$.patterns.*'
            WHEN 'things search' THEN payload -> '$.hits[*]'
            WHEN 'things detail' THEN [payload]
        END AS items
    FROM usable_responses
)
SELECT *, item ->> 'id' AS id
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos FROM listed)
WHERE json_type(item) = 'OBJECT'

WITH detail AS (
    SELECT * FROM pattern_sightings WHERE is_current AND kind = 'detail'
    QUALIFY row_number() OVER (PARTITION BY pattern_id ORDER BY seq DESC, pos DESC) = 1
)
SELECT hit.seq, hit.pos, pattern_id, hit.permalink, 'https://www.patterns.example/library/' || hit.permalink AS url,
    hit.name, detail.seq IS NOT NULL AS has_detail, detail.notes,
    nullif(list_concat(detail.categories, [replace(a, '-', ' ') FOR a IN detail.attributes]), []) AS tags
FROM pattern_sightings AS hit LEFT JOIN detail USING (pattern_id)
WHERE hit.is_current AND hit.kind = 'search'

WITH boosts AS (
    SELECT search_id, term, sum(boost) AS boost FROM clause_terms WHERE presence != 'prohibited' GROUP BY ALL
),
norms AS (SELECT search_id, sqrt(sum(boost * boost)) AS norm FROM boosts GROUP BY search_id),
totals AS (
    SELECT search_id, url, sum(boost * weight) AS total FROM boosts JOIN web_index_build USING (term) GROUP BY ALL
),
scored AS (
    SELECT search_id, url, if(norm > 0, total / norm, 0) AS score
    FROM search_presence LEFT JOIN totals USING (search_id, url) LEFT JOIN norms USING (search_id)
)
SELECT search_id, url, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, url) AS rank, score,
    name
FROM scored JOIN first_listings USING (url)

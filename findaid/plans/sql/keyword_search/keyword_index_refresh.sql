WITH dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day
    FROM (SELECT DISTINCT snapshot_date FROM repo_snapshots)
), texts AS (
    SELECT day, url, row_id AS doc, readme AS description FROM repo_snapshots JOIN dates USING (snapshot_date)
    WHERE url IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY day, url)
), changes AS (
    SELECT coalesce(b.day, a.day + 1) AS day, count(*) FILTER (a.doc IS NULL) AS added,
        count(*) FILTER (a.doc != b.doc AND a.description IS DISTINCT FROM b.description) AS changed,
        count(*) FILTER (b.doc IS NULL) AS removed, count(b.doc) AS n_docs
    FROM texts AS a FULL JOIN texts AS b ON a.url = b.url AND a.day + 1 = b.day
    GROUP BY 1
), sizes AS (
    SELECT day, count(DISTINCT term) AS n_terms, count(DISTINCT (term, url)) AS postings, count(*) AS total_length
    FROM keyword_terms(texts) JOIN texts USING (doc)
    GROUP BY day
)
SELECT snapshot_date, coalesce(COLUMNS(* EXCLUDE (snapshot_date, day)), 0)
FROM dates LEFT JOIN changes USING (day) LEFT JOIN sizes USING (day)

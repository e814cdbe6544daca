-- BM25 for a table of documents and one of the uses of terms in them, with both logarithms.
WITH counted AS (
    SELECT doc, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc))::BIGINT AS dl,
        count(*) OVER (PARTITION BY term) AS df, (SELECT count(*) FROM $1) AS n_docs, sum(count(*)) OVER () AS all_uses
    FROM $2
    GROUP BY doc, term
)
SELECT *, all_uses / n_docs AS avgdl, 1 + (n_docs - df + 0.5) / (df + 0.5) AS rarity,
    log10(rarity) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS keyword_weight,
    round(ln(rarity) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)), 3) AS web_weight
FROM counted

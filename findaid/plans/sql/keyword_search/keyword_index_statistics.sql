SELECT term, df, sum(tf)::BIGINT AS occurrences, log10(rarity) AS idf, n_docs, avgdl FROM snapshot_postings GROUP BY ALL

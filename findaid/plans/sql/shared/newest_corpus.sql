-- The search corpus of each table's latest day.
SELECT *, {'url': url, 'field': field, 'row_id': row_id} AS doc
FROM search_corpus
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY field)

SELECT term, field, row_id, tf, dl, df FROM snapshot_postings

SELECT term, count(*) AS df FROM web_index_build GROUP BY term

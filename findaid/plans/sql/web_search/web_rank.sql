WITH postings AS (SELECT * FROM web_index_build)
SELECT * FROM web_ranks_in(postings)

SELECT query_id, rank::INT AS rank, url, score, name, description
FROM web_rank JOIN first_listings USING (url)
WHERE rank <= 10

SELECT * FROM listings WHERE url IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY url)

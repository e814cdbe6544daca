SELECT url, description FROM first_listings WHERE description IS NOT NULL

SELECT url, name, description, stargazer_count, fork_count, license, tags FROM first_listings

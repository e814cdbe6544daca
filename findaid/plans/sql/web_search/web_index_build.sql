SELECT term, url, tf, weight FROM web_postings_of(first_listings)

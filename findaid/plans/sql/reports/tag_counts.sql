SELECT * FROM tag_counts_of(listings)

SELECT * FROM host_counts_of(listings)

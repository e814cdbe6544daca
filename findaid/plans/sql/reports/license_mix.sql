SELECT provider, license, count(*) AS listing_count, count(*) / sum(count(*)) OVER (PARTITION BY provider) AS share,
    sum(stargazer_count)::BIGINT AS stars
FROM (SELECT * REPLACE (if(license != '', license, '(none)') AS license) FROM first_listings)
GROUP BY provider, license

SELECT regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2) AS host, count(*) AS listing_rows
FROM $1
WHERE url IS NOT NULL
GROUP BY host

-- The rows of a table with all keyword tokens of their description, stop words included.
SELECT *, coalesce(regexp_extract_all(lower(strip_accents(description)), '[a-z]+'), []) AS all_tokens FROM $1

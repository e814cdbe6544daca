-- One row per token that is no stop word, for a table with token lists, with its term.
WITH kept_tokens AS MATERIALIZED (
    SELECT * FROM (SELECT * EXCLUDE (description, all_tokens), unnest(all_tokens) AS token FROM $1)
    WHERE token NOT IN (SELECT word FROM stop_words)
)
SELECT * FROM porter_stems(kept_tokens)

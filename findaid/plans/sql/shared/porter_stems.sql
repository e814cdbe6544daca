-- The rows of a table with the Porter stem of their token as term. A y that is a consonant is written Y meanwhile,
-- so a measure above 0 or 1 means one or two places where a consonant follows a vowel.
WITH marked AS (
    SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM (SELECT DISTINCT token FROM $1)
), step_1a AS MATERIALIZED (
    SELECT token, CASE WHEN regexp_matches(w, '(ss|i)es$') THEN w[:-3] WHEN regexp_matches(w, '[^s]s$') THEN w[:-2]
        ELSE w END AS w
    FROM marked
), step_1b AS MATERIALIZED (
    SELECT token, CASE
        WHEN w LIKE '%eed' THEN if(regexp_matches(w[:-4], '[aeiouy][^aeiouy]'), w[:-2], w)
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '[^aeiouylsz]$') AND lower(base[-1]) = base[-2] THEN base[:-2]
        WHEN regexp_full_match(base, '[^aeiouy]+[aeiouy][^aeiouywxY]') THEN base || 'e'
        ELSE base END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM step_1a)
), step_1c AS MATERIALIZED (
    SELECT token, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b
), rules(step, suffix, replacement) AS (
    VALUES (2, 'ational', 'ate'), (2, 'tional', 'tion'), (2, 'enci', 'ence'), (2, 'anci', 'ance'), (2, 'izer', 'ize'),
        (2, 'abli', 'able'), (2, 'alli', 'al'), (2, 'entli', 'ent'), (2, 'eli', 'e'), (2, 'ousli', 'ous'),
        (2, 'ization', 'ize'), (2, 'ation', 'ate'), (2, 'ator', 'ate'), (2, 'alism', 'al'), (2, 'iveness', 'ive'),
        (2, 'fulness', 'ful'), (2, 'ousness', 'ous'), (2, 'aliti', 'al'), (2, 'iviti', 'ive'), (2, 'biliti', 'ble'),
        (3, 'icate', 'ic'), (3, 'ative', ''), (3, 'alize', 'al'), (3, 'iciti', 'ic'), (3, 'ical', 'ic'),
        (3, 'ful', ''), (3, 'ness', '')
), step_2 AS MATERIALIZED (
    SELECT token,
        if(regexp_matches(w[:-len(suffix) - 1], '[aeiouy][^aeiouy]'), w[:-len(suffix) - 1] || replacement, w) AS w
    FROM step_1c LEFT JOIN rules ON step = 2 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY len(suffix) DESC) = 1
), step_3 AS MATERIALIZED (
    SELECT token,
        if(regexp_matches(w[:-len(suffix) - 1], '[aeiouy][^aeiouy]'), w[:-len(suffix) - 1] || replacement, w) AS w
    FROM step_2 LEFT JOIN rules ON step = 3 AND ends_with(w, suffix)
), step_4 AS MATERIALIZED (
    SELECT token, if(regexp_matches(base, '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]'), base, w) AS w
    FROM (
        SELECT *, regexp_replace(
            w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$',
                '\1') AS base
        FROM step_3)
), step_5a AS MATERIALIZED (
    SELECT token, if(regexp_matches(w, '[aeiouy][^aeiouy].*e$')
        AND NOT regexp_full_match(w, '[^aeiouy]+[aeiouy][^aeiouywxY]e'), w[:-2], w) AS w
    FROM step_4
), step_5b AS MATERIALIZED (
    SELECT token, if(w LIKE '%ll' AND regexp_matches(w, '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]'), w[:-2], w) AS w
    FROM step_5a
)
SELECT * EXCLUDE (w), if(len(token) <= 2, token, replace(w, 'Y', 'y')) AS term FROM $1 JOIN step_5b USING (token)

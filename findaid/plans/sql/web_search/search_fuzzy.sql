-- levenshtein counts bytes here, so both words are first respelled with one byte per character.
WITH pairs AS (
    SELECT clause_id, known.term AS matched_term, search_id, df, edits, string_split(clause.term, '') AS letters
    FROM stemmed_clauses AS clause JOIN web_vocabulary AS known ON abs(len(known.term) - len(clause.term)) <= edits
    WHERE edits >= 1
)
SELECT clause_id, matched_term, search_id, levenshtein(
    array_to_string([chr(1 + list_position(letters, c)) FOR c IN letters], ''),
    array_to_string([chr(1 + coalesce(list_position(letters, c), 0)) FOR c IN string_split(matched_term, '')], '')
)::INT AS distance, df
FROM pairs
WHERE distance <= edits

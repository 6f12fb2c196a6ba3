-- The distinct phrases of each skill.
SELECT DISTINCT skill_id, array_to_string(words, ' ') AS phrase, words AS phrase_words, skill_name, skill_type
FROM (
    SELECT *, regexp_extract_all(lower(unnest(surface_forms)), '[\pL\pN+#]+(?:\.[\pL\pN+#]+)*') AS words
    FROM skill_dictionary
)
WHERE len(words) > 0

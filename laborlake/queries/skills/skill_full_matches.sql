-- uses: searched_words, dictionary_phrases
SELECT
    record_id, sentence_no, skill_id, skill_name,
    (min(place) - 1)::INTEGER AS first_token,
    count(DISTINCT place)::INTEGER AS occurrences
FROM searched_words
JOIN dictionary_phrases ON word = phrase_words[1]
WHERE words[place:place + len(phrase_words) - 1] = phrase_words
GROUP BY ALL

-- uses: searched_words, dictionary_phrases, skill_full_matches
WITH scored AS (
    SELECT record_id, sentence_no, skill_id, count(DISTINCT word) / len(list_distinct(phrase_words)) AS share
    FROM searched_words
    JOIN (SELECT *, unnest(phrase_words) AS word FROM dictionary_phrases) USING (word)
    GROUP BY record_id, sentence_no, skill_id, phrase_words
)
SELECT record_id, sentence_no, skill_id, max(share) AS score, count(first_token) > 0 AS is_full
FROM scored
LEFT JOIN skill_full_matches USING (record_id, sentence_no, skill_id)
WHERE share >= 0.6::DOUBLE
GROUP BY ALL

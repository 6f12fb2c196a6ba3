-- uses: searched_words, filter_language, dictionary_phrases
SELECT
    word AS token,
    count(DISTINCT record_id) AS records,
    count(*) AS occurrences,
    count(DISTINCT company) AS companies,
    min(batch_date) AS first_batch
FROM searched_words
JOIN filter_language USING (record_id)
JOIN (SELECT DISTINCT record_id, company, batch_date FROM posting_records) USING (record_id)
WHERE is_english
    AND regexp_matches(word, '^\pL..')
    AND word NOT IN (SELECT unnest(phrase_words) FROM dictionary_phrases)
    AND word NOT IN (SELECT token FROM word_vectors)
    AND word NOT IN (SELECT lower(term) FROM word_lists)
GROUP BY word
HAVING records >= 2

-- uses: sentence_words
SELECT
    record_id, sentence_no, sentence,
    coalesce(array_to_string(words, ' '), '') AS tokens,
    len(words)::INTEGER AS token_count
FROM sentence_words

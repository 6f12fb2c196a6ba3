-- Every token of the requirement and task sentences, with its place from 1.
-- uses: sentence_words, trigger_sentences
SELECT record_id, sentence_no, words, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM sentence_words
WHERE (record_id, sentence_no) IN (SELECT (record_id, sentence_no) FROM trigger_sentences)
    OR list_has_any(words[1:2], (SELECT list(lower(term)) FROM word_lists WHERE list_name = 'verb'))

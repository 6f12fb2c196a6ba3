-- uses: sentence_words
WITH usable AS MATERIALIZED (
    SELECT token, vector::DOUBLE[] AS vector
    FROM word_vectors
    WHERE len(vector) = 64 AND len([x FOR x IN vector IF isfinite(x)]) = 64 AND len([x FOR x IN vector IF x <> 0]) > 0
),
nearest AS (
    SELECT word.token, seed.token AS trigger_word, list_cosine_similarity(word.vector, seed.vector) AS similarity
    FROM usable AS word
    JOIN usable AS seed ON seed.token IN (
        'proficient', 'experience', 'skills', 'required', 'knowledge', 'expertise', 'purpose', 'ability',
        'qualifications', 'role', 'responsible', 'duties', 'looking', 'seeking', 'task', 'candidate'
    )
    QUALIFY row_number() OVER (PARTITION BY word.token ORDER BY similarity DESC, seed.token) = 1
)
SELECT
    record_id, sentence_no, token, trigger_word, similarity,
    (count(*) OVER (PARTITION BY record_id, sentence_no))::INTEGER AS qualifying_tokens
FROM (SELECT *, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM sentence_words)
JOIN nearest USING (token)
WHERE similarity >= 0.75
QUALIFY place = min(place) OVER (PARTITION BY record_id, sentence_no)

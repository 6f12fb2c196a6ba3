-- uses: record_tokens
WITH winners AS (
    SELECT record_id, category AS lang, count(*) AS hits
    FROM record_tokens
    JOIN (SELECT DISTINCT lower(term) AS token, category FROM word_lists WHERE list_name = 'stop') USING (token)
    WHERE category IS NOT NULL
    GROUP BY record_id, category
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY count(*) DESC, category) = 1
)
SELECT record_id, lang, coalesce(hits, 0) AS hits, coalesce(lang = 'en', false) AS is_english
FROM (SELECT DISTINCT record_id FROM posting_records)
LEFT JOIN winners USING (record_id)

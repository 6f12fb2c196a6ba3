-- The columns of license_report that count plain mentions.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
phrases (phrase, label) AS (
    VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')
),
places AS (
    SELECT
        doc_id, start,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS onward
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM worded)
),
mentions AS (SELECT doc_id, start, label FROM places JOIN phrases ON starts_with(onward || ' ', phrase || ' '))
SELECT
    doc_id,
    len(words) AS n_words,
    count(start) AS n_base,
    min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded
LEFT JOIN mentions USING (doc_id)
GROUP BY ALL

-- The sentences of every distinct record, with their tokens as an array.
WITH cut AS (
    SELECT DISTINCT record_id, [
        regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR piece IN string_split(
            regexp_replace(job_description, '([.!?])[\pZ\t-\r\x85]', '\1' || chr(10), 'g'), chr(10)
        )
    ] AS pieces
    FROM posting_records
),
numbered AS (
    SELECT record_id, (generate_subscripts(kept, 1) - 1)::INTEGER AS sentence_no, unnest(kept) AS sentence
    FROM (SELECT record_id, [piece FOR piece IN pieces IF piece <> ''] AS kept FROM cut)
)
SELECT *, regexp_extract_all(lower(sentence), '[\pL\pN+#]+(?:\.[\pL\pN+#]+)*') AS words
FROM numbered

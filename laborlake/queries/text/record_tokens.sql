-- Every token of every distinct record's description.
SELECT
    record_id,
    unnest(regexp_extract_all(lower(job_description), '[\pL\pN+#]+(?:\.[\pL\pN+#]+)*')) AS token
FROM (SELECT DISTINCT * FROM posting_records)

WITH histograms AS (
    SELECT DISTINCT
        response_id, title, json_extract(CASE WHEN json_valid(body) THEN body END, '$.histogram') AS histogram
    FROM salary_responses
),
entries AS (SELECT *, unnest(json_keys(histogram)) AS label FROM histograms),
buckets AS (
    SELECT *, json_extract(histogram, '/' || label) AS amount FROM entries WHERE regexp_full_match(label, '[0-9]{1,15}')
)
SELECT response_id, TRY_CAST(label AS BIGINT) AS salary, title, TRY_CAST(amount AS BIGINT) AS jobs
FROM buckets
WHERE json_type(amount) IN ('UBIGINT', 'BIGINT') AND jobs > 0

WITH judged AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY batch_date, job_link) > 1 AS link_is_shared,
        mapped_onet_title IN (SELECT lower(title) FROM occupation_titles WHERE title IS NOT NULL) AS title_is_known
    FROM (SELECT DISTINCT * FROM posting_batches)
)
SELECT row_id, check_name, column_name, batch_date, failed_value
FROM judged, LATERAL (VALUES
    ('not_null', 'job_link', job_link, job_link IS NULL),
    ('not_null', 'job_title', job_title, job_title IS NULL),
    ('not_null', 'company', company, company IS NULL),
    ('not_null', 'job_description', job_description, job_description IS NULL),
    ('unique', 'job_link', job_link, job_link IS NOT NULL AND link_is_shared),
    ('accepted_values', 'job_flexibility', job_flexibility, job_flexibility NOT IN ('Remote', 'Hybrid', 'On-site')),
    ('relationships', 'mapped_onet_title', mapped_onet_title, mapped_onet_title IS NOT NULL AND NOT title_is_known)
) AS checks(check_name, column_name, failed_value, fails)
WHERE fails

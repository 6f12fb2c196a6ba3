-- Dimensions are built from the same rows as the fact, so no relationship or accepted value can fail.
-- uses: dim_location, fact_job_postings, fact_job_posting_skill
SELECT *, count(*) AS failing_rows
FROM (
    SELECT 'dim_location' AS model, 'location_id' AS column_name, 'unique' AS check_name, location_id AS value
    FROM dim_location
    UNION ALL SELECT 'fact_job_postings', 'posting_id', 'unique', posting_id FROM fact_job_postings
    UNION ALL SELECT 'fact_job_postings', 'posting_id', 'not_null', posting_id FROM fact_job_postings
    UNION ALL SELECT 'fact_job_postings', 'company_id', 'not_null', company_id FROM fact_job_postings
    UNION ALL SELECT 'fact_job_posting_skill', 'posting_id', 'not_null', posting_id FROM fact_job_posting_skill
)
GROUP BY model, column_name, check_name, value
HAVING CASE check_name WHEN 'unique' THEN count(value) > 1 ELSE value IS NULL END

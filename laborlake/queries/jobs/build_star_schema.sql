-- uses: check_suite
WITH keys AS (
    SELECT 'stg_job_postings' AS model, count(*) AS row_count, count(DISTINCT job_url) AS key_count
    FROM stg_job_postings
    UNION ALL SELECT 'dim_company', count(*), count(DISTINCT company_id) FROM dim_company
    UNION ALL SELECT 'dim_location', count(*), count(DISTINCT location_id) FROM dim_location
    UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_id) FROM dim_date
    UNION ALL SELECT 'dim_skills', count(*), count(DISTINCT skill_id) FROM dim_skills
    UNION ALL SELECT 'fact_job_postings', count(*), count(DISTINCT posting_id) FROM fact_job_postings
    UNION ALL SELECT 'fact_job_posting_skill', count(*), count(DISTINCT posting_id) FROM fact_job_posting_skill
)
SELECT model, row_count, key_count, count(passed) AS checks, count(*) FILTER (NOT passed) AS failed_checks
FROM keys
LEFT JOIN check_suite USING (model)
GROUP BY ALL

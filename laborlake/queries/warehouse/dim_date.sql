-- uses: stg_job_postings
SELECT DISTINCT
    posting_date AS date_id, year(posting_date) AS year, month(posting_date) AS month, day(posting_date) AS day
FROM stg_job_postings

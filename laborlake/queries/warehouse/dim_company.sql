-- uses: stg_job_postings
SELECT md5(company_name) AS company_id, company_name, min(company_url) AS company_url
FROM stg_job_postings
WHERE company_name IS NOT NULL
GROUP BY company_name

-- uses: surviving_rows
SELECT
    md5(job_title || company_name || city || governorate || country) AS posting_id,
    posting_date AS date_id,
    md5(company_name) AS company_id,
    md5(city || governorate || country) AS location_id,
    job_url, job_title, job_description, employment_type, job_flexibility,
    mapped_onet_title, onet_score, mean_salary_egp, median_salary_egp, p10_salary_egp, p90_salary_egp,
    salary_datapoints
FROM surviving_rows

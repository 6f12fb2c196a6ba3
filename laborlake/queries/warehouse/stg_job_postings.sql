-- DuckDB's trim removes exactly the Unicode space separators.
SELECT
    row_id,
    fetched_at,
    trim(company) AS company_name,
    nullif(trim(company_url), '') AS company_url,
    nullif(trim(string_split(location, ',')[-3]), '') AS city,
    nullif(trim(string_split(location, ',')[-2]), '') AS governorate,
    nullif(trim(string_split(location, ',')[-1]), '') AS country,
    nullif(trim(job_link), '') AS job_url,
    trim(job_title) AS job_title,
    trim(job_description) AS job_description,
    trim(employment_type) AS employment_type,
    CASE
        WHEN lower(trim(job_flexibility)) NOT IN ('', 'undefined') THEN trim(job_flexibility)
        ELSE 'Not Specified'
    END AS job_flexibility,
    mapped_onet_title, onet_score, mean_salary_egp, median_salary_egp, p10_salary_egp, p90_salary_egp,
    salary_datapoints,
    DATE '2025-10-20' AS posting_date,
    hard_skills,
    soft_skills
FROM raw_job_postings
WHERE trim(job_description) <> ''

-- uses: openings
SELECT
    grouping(month_start, country, employment_type, job_flexibility)::INTEGER AS rolled_up,
    month_start, country, employment_type, job_flexibility,
    count(*) AS postings,
    count(DISTINCT company_name) AS companies,
    count(pay) AS priced_postings,
    avg(pay) AS mean_pay
FROM (SELECT *, date_trunc('month', first_seen)::DATE AS month_start FROM openings)
GROUP BY CUBE (month_start, country, employment_type, job_flexibility)
HAVING count(*) > 0

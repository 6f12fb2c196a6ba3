-- The market postings, with their skills as sorted arrays.
-- uses: placed_rows, surviving_rows
WITH histories AS (
    SELECT
        job_title, company_name, city, governorate, country,
        min(fetched_at)::DATE AS first_seen,
        max(fetched_at)::DATE AS last_seen,
        count(DISTINCT job_url) AS links,
        list_sort(list_distinct(flatten(list(hard)))) AS hard_names,
        list_sort(list_distinct(flatten(list(soft)))) AS soft_names
    FROM placed_rows
    WHERE job_title <> '' AND company_name <> ''
    GROUP BY ALL
)
SELECT
    row_id, job_title, company_name, city, governorate, country, employment_type, job_flexibility,
    mapped_onet_title AS occupation,
    CASE WHEN isfinite(median_salary_egp) AND median_salary_egp > 0 THEN median_salary_egp END AS pay,
    first_seen, last_seen, links, hard_names, soft_names,
    list_sort(list_distinct(hard_names || soft_names)) AS skills
FROM surviving_rows
JOIN histories USING (job_title, company_name, city, governorate, country)

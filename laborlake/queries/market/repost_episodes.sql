-- uses: placed_rows
WITH seen AS (
    SELECT DISTINCT row_id, job_title, company_name, city, governorate, country, job_url, fetched_at::DATE AS day
    FROM placed_rows
    WHERE job_title <> '' AND company_name <> ''
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY job_title, company_name, city, governorate, country ORDER BY day) AS gap
    FROM seen
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 30)
        OVER (PARTITION BY job_title, company_name, city, governorate, country ORDER BY day) AS episode
    FROM gaps
)
SELECT
    job_title, company_name, city, governorate, country,
    episode::INTEGER AS episode_no,
    min(day) AS started_on,
    max(day) AS ended_on,
    (max(day) - min(day) + 1)::INTEGER AS days_open,
    count(*) AS sightings,
    count(DISTINCT job_url) AS links
FROM numbered
GROUP BY ALL

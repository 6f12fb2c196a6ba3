-- uses: current_responses, parse_salary_histograms
WITH counted AS (
    SELECT
        *,
        sum(jobs) OVER (PARTITION BY job_family)::BIGINT AS n,
        sum(jobs) OVER (PARTITION BY job_family ORDER BY salary) AS reached,
        unnest([0.1, 0.5, 0.9]) AS p
    FROM (SELECT DISTINCT job_family, lower(title) AS title FROM occupation_titles WHERE job_family IS NOT NULL)
    JOIN current_responses USING (title)
    JOIN parse_salary_histograms USING (title, response_id)
),
figures AS (
    SELECT
        job_family, n, p,
        count(DISTINCT title) AS priced_titles,
        sum(salary::HUGEINT * jobs) / n AS mean_salary,
        min(salary) FILTER (reached > floor(p * (n - 1))) AS below,
        min(salary) FILTER (reached > ceil(p * (n - 1))) AS above,
        (below + (above - below) * (p * (n - 1) % 1)::DOUBLE) AS amount
    FROM counted
    GROUP BY job_family, n, p
)
SELECT
    job_family, priced_titles, n AS datapoints, mean_salary,
    min(amount) FILTER (p = 0.1) AS p10_salary,
    min(amount) FILTER (p = 0.5) AS median_salary,
    min(amount) FILTER (p = 0.9) AS p90_salary
FROM figures
GROUP BY ALL

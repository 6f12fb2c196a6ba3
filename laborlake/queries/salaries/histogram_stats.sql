-- uses: parse_salary_histograms
WITH counted AS (
    SELECT
        *,
        sum(jobs) OVER (PARTITION BY response_id)::BIGINT AS n,
        sum(jobs) OVER (PARTITION BY response_id ORDER BY salary) AS reached,
        unnest([0.1, 0.5, 0.9]) AS p
    FROM parse_salary_histograms
),
figures AS (
    SELECT
        response_id, n, p,
        sum(salary::HUGEINT * jobs) / n AS mean,
        min(salary) FILTER (reached > floor(p * (n - 1))) AS below,
        min(salary) FILTER (reached > ceil(p * (n - 1))) AS above,
        (below + (above - below) * (p * (n - 1) % 1)::DOUBLE) AS amount
    FROM counted
    GROUP BY response_id, n, p
)
SELECT
    response_id, title,
    min(n) AS datapoints,
    min(mean) AS mean_salary,
    min(amount) FILTER (p = 0.1) AS p10_salary,
    min(amount) FILTER (p = 0.5) AS median_salary,
    min(amount) FILTER (p = 0.9) AS p90_salary
FROM salary_responses
LEFT JOIN figures USING (response_id)
GROUP BY response_id, title

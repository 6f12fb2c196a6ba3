-- uses: histogram_stats
WITH months AS (
    SELECT
        title,
        date_trunc('month', fetched_at)::DATE AS month_start,
        count(DISTINCT response_id) AS responses,
        last(median_salary ORDER BY fetched_at, response_id) AS median_salary
    FROM histogram_stats
    JOIN salary_responses USING (response_id, title)
    WHERE datapoints IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lag(month_start) OVER by_month AS previous_month,
    median_salary / nullif(lag(median_salary) OVER by_month, 0) AS ratio_to_previous,
    median_salary / nullif(first_value(median_salary) OVER by_month, 0) AS ratio_to_first
FROM months
WINDOW by_month AS (PARTITION BY title ORDER BY month_start)

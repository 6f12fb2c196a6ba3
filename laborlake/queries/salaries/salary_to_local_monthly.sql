-- uses: current_responses, histogram_stats, latest_ppp_factor
SELECT
    title, response_id,
    round_even(mean_salary / 12 * factor * 100, 0) / 100 AS mean_salary_egp,
    round_even(median_salary / 12 * factor * 100, 0) / 100 AS median_salary_egp,
    round_even(p10_salary / 12 * factor * 100, 0) / 100 AS p10_salary_egp,
    round_even(p90_salary / 12 * factor * 100, 0) / 100 AS p90_salary_egp,
    datapoints AS salary_datapoints
FROM current_responses
JOIN histogram_stats USING (title, response_id)
JOIN latest_ppp_factor ON country_code = 'EG'
WHERE datapoints IS NOT NULL

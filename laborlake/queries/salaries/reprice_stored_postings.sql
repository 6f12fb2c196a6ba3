-- uses: histogram_stats, latest_ppp_factor
WITH answers AS (
    SELECT response_id, title, fetched_at, median_salary
    FROM histogram_stats
    JOIN salary_responses USING (response_id, title)
    WHERE datapoints IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, fetched_at ORDER BY response_id DESC) = 1
)
SELECT
    row_id, mapped_onet_title, response_id,
    median_salary_egp AS stored_median,
    median_salary / 12 * (SELECT factor FROM latest_ppp_factor WHERE country_code = 'EG') AS restated_median,
    median_salary / 12 * (SELECT factor FROM latest_ppp_factor WHERE country_code = 'EG')
        / nullif(median_salary_egp, 0) AS ratio
FROM (SELECT DISTINCT * FROM raw_job_postings WHERE mapped_onet_title IS NOT NULL) AS posting
ASOF LEFT JOIN answers ON title = mapped_onet_title AND posting.fetched_at >= answers.fetched_at

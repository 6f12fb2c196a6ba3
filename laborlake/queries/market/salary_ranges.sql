-- uses: openings
SELECT
    occupation, country,
    count(*) AS postings,
    count(pay) AS priced_postings,
    min(pay) AS min_pay,
    quantile_cont(pay, 0.1) AS p10_pay,
    quantile_cont(pay, 0.5) AS median_pay,
    quantile_cont(pay, 0.9) AS p90_pay,
    max(pay) AS max_pay,
    avg(pay) AS mean_pay
FROM openings
WHERE occupation IS NOT NULL
GROUP BY occupation, country

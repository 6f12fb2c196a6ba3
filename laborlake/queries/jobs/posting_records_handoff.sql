SELECT
    * EXCLUDE (batch_date, fetched_at),
    NULL::VARCHAR AS mapped_onet_title,
    NULL::DOUBLE AS onet_score,
    NULL::DOUBLE AS mean_salary_egp,
    NULL::DOUBLE AS median_salary_egp,
    NULL::DOUBLE AS p10_salary_egp,
    NULL::DOUBLE AS p90_salary_egp,
    NULL::BIGINT AS salary_datapoints
FROM posting_records

-- The staged row that stands for each opening.
-- uses: placed_rows
SELECT *
FROM placed_rows
QUALIFY row_number() OVER (
    PARTITION BY job_title, company_name, city, governorate, country
    ORDER BY job_description DESC, job_url NULLS LAST, row_id
) = 1

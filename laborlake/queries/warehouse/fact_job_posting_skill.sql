-- uses: placed_rows
SELECT DISTINCT
    md5(job_title || company_name || city || governorate || country) AS posting_id,
    md5(unnest(hard || soft)) AS skill_id
FROM placed_rows

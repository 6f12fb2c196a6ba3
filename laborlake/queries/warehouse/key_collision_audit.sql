-- uses: dim_location, dim_skills, surviving_rows
SELECT model, key_value, count(*) AS model_rows, string_agg(member, chr(10) ORDER BY member) AS members
FROM (
    SELECT 'dim_location' AS model, location_id AS key_value, concat_ws('|', city, governorate, country) AS member
    FROM dim_location
    UNION ALL
    SELECT 'dim_skills', skill_id, skill_name || '|' || skill_type FROM dim_skills
    UNION ALL
    SELECT
        'fact_job_postings',
        md5(job_title || company_name || city || governorate || country),
        concat_ws('|', job_title, company_name, city, governorate, country)
    FROM surviving_rows
)
GROUP BY model, key_value
HAVING count(key_value) > 1

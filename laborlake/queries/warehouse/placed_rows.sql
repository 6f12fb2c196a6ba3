-- Staged rows with empty strings for missing place pieces, and their skill lists as arrays.
-- uses: stg_job_postings
SELECT
    * REPLACE (coalesce(city, '') AS city, coalesce(governorate, '') AS governorate, coalesce(country, '') AS country),
    [trim(piece) FOR piece IN string_split(coalesce(hard_skills, ''), ',') IF trim(piece) <> ''] AS hard,
    [trim(piece) FOR piece IN string_split(coalesce(soft_skills, ''), ',') IF trim(piece) <> ''] AS soft
FROM stg_job_postings

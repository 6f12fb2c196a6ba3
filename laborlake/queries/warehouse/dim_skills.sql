-- uses: placed_rows
SELECT md5(skill_name) AS skill_id, skill_name, skill_type
FROM (
    SELECT unnest(hard) AS skill_name, 'Hard' AS skill_type FROM placed_rows
    UNION
    SELECT unnest(soft), 'Soft' FROM placed_rows
)

-- uses: openings
SELECT
    * EXCLUDE (hard_names, soft_names, skills),
    coalesce(array_to_string(hard_names, ', '), '') AS hard_skills,
    coalesce(array_to_string(soft_names, ', '), '') AS soft_skills
FROM openings

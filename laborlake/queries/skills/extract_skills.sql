-- uses: filter_language, filter_skill_noise
SELECT
    record_id,
    job_link,
    coalesce(string_agg(skill_name, ', ' ORDER BY skill_name) FILTER (skill_type = 'Hard Skill'), '') AS hard_skills,
    coalesce(string_agg(skill_name, ', ' ORDER BY skill_name) FILTER (skill_type = 'Soft Skill'), '') AS soft_skills
FROM (SELECT DISTINCT record_id, job_link FROM posting_records)
JOIN filter_language USING (record_id)
LEFT JOIN (FROM filter_skill_noise WHERE verdict = 'kept') USING (record_id)
WHERE is_english
GROUP BY ALL

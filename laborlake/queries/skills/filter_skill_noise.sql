-- uses: skill_partial_matches
WITH matched AS (
    SELECT DISTINCT
        record_id, skill_id, skill_name, skill_type,
        regexp_replace(lower(skill_name), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
        lower(job_description) AS context
    FROM skill_partial_matches
    JOIN skill_dictionary USING (skill_id)
    JOIN posting_records USING (record_id)
)
SELECT record_id, skill_id, skill_name, skill_type, CASE
    WHEN name IN (
        'e (programming language)', 'library for www in perl', 'component object model (com)',
        'hostile work environment', 'sage safe x3', 'inquiry', 'workflows', 'flooring', 'target 3001!'
    ) THEN 'blocked'
    WHEN name = 'r' AND NOT regexp_matches(context, 'r programming|rstudio') THEN 'no_context'
    WHEN name = 'c' AND NOT regexp_matches(context, 'c programming|embedded c|c\+\+') THEN 'no_context'
    WHEN name NOT IN ('r', 'c') AND length(name) <= 2 THEN 'too_short'
    WHEN skill_type IN ('Hard Skill', 'Soft Skill') THEN 'kept'
    ELSE 'other_type'
END AS verdict
FROM matched

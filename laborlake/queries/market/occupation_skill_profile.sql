-- uses: openings
WITH known AS (FROM openings WHERE occupation IS NOT NULL),
listings AS (SELECT occupation, unnest(hard_names) AS skill_name FROM known)
SELECT
    occupation, skill_name, occupation_postings, skill_postings,
    skill_postings / occupation_postings AS share,
    share / (everywhere / (SELECT count(*) FROM known)) AS lift
FROM (SELECT occupation, skill_name, count(*) AS skill_postings FROM listings GROUP BY ALL)
JOIN (SELECT occupation, count(*) AS occupation_postings FROM known GROUP BY ALL) USING (occupation)
JOIN (SELECT skill_name, count(*) AS everywhere FROM listings GROUP BY ALL) USING (skill_name)
WHERE occupation_postings >= 5 AND skill_postings >= 2 AND 5 * skill_postings >= occupation_postings

-- Ordered pairs of occupations with a core skill in common.
-- uses: occupation_skill_profile
WITH cores AS (
    SELECT occupation, list(skill_name ORDER BY skill_name) AS core FROM occupation_skill_profile GROUP BY ALL
)
SELECT
    here.occupation AS from_occupation,
    there.occupation AS to_occupation,
    len(list_intersect(here.core, there.core)) / len(there.core) AS coverage,
    [skill FOR skill IN there.core IF NOT list_contains(here.core, skill)] AS missing
FROM cores AS here
JOIN cores AS there ON here.occupation <> there.occupation AND list_has_any(here.core, there.core)

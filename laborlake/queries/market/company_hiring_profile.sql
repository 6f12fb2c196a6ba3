-- uses: openings
WITH leading_skills AS (
    SELECT company_name, skill
    FROM (SELECT company_name, unnest(hard_names) AS skill FROM openings)
    GROUP BY company_name, skill
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, skill) = 1
)
SELECT
    company_name,
    count(*) AS postings,
    count(*) FILTER (links > 1) AS reposted,
    count(DISTINCT occupation) AS occupations,
    count(DISTINCT nullif(country, '')) AS countries,
    avg((job_flexibility = 'Remote')::INTEGER) AS remote_share,
    median(pay) AS median_pay,
    min(first_seen) AS first_seen,
    max(last_seen) AS last_seen,
    min(skill) AS top_hard_skill
FROM openings
LEFT JOIN leading_skills USING (company_name)
GROUP BY company_name

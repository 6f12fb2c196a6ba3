-- uses: openings
WITH demand AS (
    SELECT country, skill_name, skill_type, count(*) AS postings, median(pay) AS median_pay
    FROM (
        SELECT country, pay, unnest(hard_names) AS skill_name, 'Hard' AS skill_type FROM openings
        UNION ALL
        SELECT country, pay, unnest(soft_names), 'Soft' FROM openings
    )
    GROUP BY ALL
)
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY postings DESC, skill_name, skill_type))::INTEGER AS demand_rank,
    skill_name, skill_type, postings, postings / total AS share, median_pay
FROM demand
JOIN (SELECT country, count(*) AS total FROM openings GROUP BY country) USING (country)
QUALIFY demand_rank <= 10

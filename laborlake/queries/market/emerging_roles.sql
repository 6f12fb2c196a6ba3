-- uses: openings
WITH aged AS (SELECT *, max(first_seen) OVER () - first_seen AS age FROM openings WHERE occupation IS NOT NULL),
counts AS (
    SELECT
        occupation,
        count(*) FILTER (age < 28) AS recent_postings,
        count(*) FILTER (age BETWEEN 28 AND 111) AS earlier_postings,
        count(DISTINCT company_name) FILTER (age < 28) AS recent_companies
    FROM aged
    GROUP BY occupation
),
listed AS (
    SELECT *, ((recent_postings + 1) / (sum(recent_postings) OVER () + 1))
        / ((earlier_postings + 1) / (sum(earlier_postings) OVER () + 1)) AS growth
    FROM counts
    QUALIFY recent_postings >= 3
)
SELECT *, (
    SELECT count(*) + 1 FROM listed AS other
    WHERE (other.recent_postings + 1) * (listed.earlier_postings + 1)
        > (listed.recent_postings + 1) * (other.earlier_postings + 1)
)::INTEGER AS growth_rank
FROM listed

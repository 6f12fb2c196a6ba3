-- uses: openings
WITH priced AS (FROM openings WHERE pay IS NOT NULL),
asked AS (
    SELECT country, skill_name, count(*) AS postings_with, sum(pay) AS paid
    FROM (SELECT country, pay, unnest(skills) AS skill_name FROM priced)
    GROUP BY ALL
)
SELECT
    country, skill_name, postings_with,
    total - postings_with AS postings_without,
    paid / postings_with AS mean_pay_with,
    (all_paid - paid) / postings_without AS mean_pay_without,
    mean_pay_with / mean_pay_without AS premium
FROM asked
JOIN (SELECT country, count(*) AS total, sum(pay) AS all_paid FROM priced GROUP BY ALL) USING (country)
WHERE postings_with >= 5 AND postings_without >= 5

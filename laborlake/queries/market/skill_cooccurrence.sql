-- uses: openings
WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS postings FROM (SELECT row_id, unnest(skills) AS skill FROM openings)
)
SELECT
    a.skill AS skill_a,
    b.skill AS skill_b,
    count(*) AS together,
    a.postings AS postings_a,
    b.postings AS postings_b,
    count(*) / (a.postings + b.postings - count(*)) AS jaccard,
    count(*) * (SELECT count(*) FROM openings) / (a.postings * b.postings) AS lift
FROM listings AS a
JOIN listings AS b ON a.row_id = b.row_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.postings, b.postings
HAVING count(*) >= 5

-- uses: openings
WITH dated AS (SELECT date_trunc('week', first_seen)::DATE AS week_start, skills FROM openings),
listings AS (SELECT week_start, unnest(skills) AS skill_name FROM dated),
weeks AS (
    SELECT
        skill_name,
        unnest(generate_series(min(week_start), (SELECT max(week_start) FROM dated), INTERVAL 7 DAY))::DATE
            AS week_start
    FROM listings
    GROUP BY skill_name
),
counts AS (
    SELECT skill_name, week_start, count(listings.skill_name) AS postings
    FROM weeks
    LEFT JOIN listings USING (skill_name, week_start)
    GROUP BY ALL
)
SELECT
    skill_name, week_start, postings,
    postings / total AS share,
    postings - lag(postings) OVER by_week AS weekly_change,
    avg(postings) OVER (by_week ROWS 3 PRECEDING) AS four_week_mean
FROM counts
LEFT JOIN (SELECT week_start, count(*) AS total FROM dated GROUP BY ALL) USING (week_start)
WINDOW by_week AS (PARTITION BY skill_name ORDER BY week_start)

-- uses: openings, occupation_pairs
WITH medians AS (SELECT occupation, median(pay) AS pay FROM openings GROUP BY ALL)
SELECT
    from_occupation,
    (row_number() OVER (PARTITION BY from_occupation ORDER BY coverage DESC, to_occupation))::INTEGER AS move_rank,
    to_occupation,
    coverage,
    coalesce(array_to_string(missing, ', '), '') AS missing_skills,
    there.pay / here.pay AS pay_ratio
FROM occupation_pairs
JOIN medians AS here ON here.occupation = from_occupation
JOIN medians AS there ON there.occupation = to_occupation
QUALIFY move_rank <= 5

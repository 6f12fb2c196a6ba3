-- uses: check_suite, build_star_schema
SELECT
    model, column_name, check_name,
    CASE check_name
        WHEN 'not_null' THEN failures
        ELSE (SELECT count(*) FROM dim_skills WHERE skill_type NOT IN ('Soft', 'Hard'))
    END AS failing_rows,
    row_count AS written_rows
FROM check_suite JOIN build_star_schema USING (model)
WHERE check_name IN ('not_null', 'accepted_values')

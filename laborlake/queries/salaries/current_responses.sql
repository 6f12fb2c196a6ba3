-- The latest answer for each title.
SELECT title, response_id
FROM salary_responses
WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, response_id DESC) = 1

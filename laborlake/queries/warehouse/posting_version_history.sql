WITH states AS (
    SELECT *, [company, location, job_title, job_description, employment_type, job_flexibility] AS content
    FROM posting_batches
    WHERE job_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_link, batch_date ORDER BY fetched_at DESC, row_id DESC) = 1
),
starts AS (
    SELECT *, row_number() OVER days AS state_no, count(*) OVER (PARTITION BY job_link) AS state_count
    FROM states
    WINDOW days AS (PARTITION BY job_link ORDER BY batch_date)
    QUALIFY content IS DISTINCT FROM lag(content) OVER days
)
SELECT
    job_link,
    (row_number() OVER days)::INTEGER AS version_no,
    row_id,
    batch_date AS valid_from,
    lead(batch_date) OVER days AS valid_to,
    coalesce(lead(state_no) OVER days, state_count + 1) - state_no AS batches,
    lead(batch_date) OVER days IS NULL AS is_current
FROM starts
WINDOW days AS (PARTITION BY job_link ORDER BY batch_date)

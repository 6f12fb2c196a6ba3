WITH every_row AS (
    SELECT job_link, DATE '0001-01-01' AS loaded FROM raw_job_postings
    UNION ALL
    SELECT job_link, batch_date FROM posting_batches
),
lifetimes AS (
    SELECT *, (
        SELECT min(batch_date) FROM posting_batches AS later
        WHERE later.job_link = every_row.job_link AND later.batch_date > loaded
    ) AS removed
    FROM every_row
)
SELECT
    batch_date,
    count(*) FILTER (loaded = batch_date) AS incoming_rows,
    count(*) FILTER (loaded = batch_date AND job_link IS NULL) AS null_link_rows,
    count(DISTINCT job_link) FILTER (loaded = batch_date)
        - count(DISTINCT job_link) FILTER (removed = batch_date) AS new_links,
    count(DISTINCT job_link) FILTER (removed = batch_date) AS replaced_links,
    count(*) FILTER (removed = batch_date) AS removed_rows,
    count(*) FILTER (removed IS NULL OR removed > batch_date) AS table_rows
FROM (SELECT DISTINCT batch_date FROM posting_batches)
JOIN lifetimes ON loaded <= batch_date
GROUP BY batch_date

SELECT row_id, NULL::DATE AS batch_date, * EXCLUDE (row_id)
FROM raw_job_postings AS held
WHERE NOT EXISTS (FROM posting_batches AS later WHERE later.job_link = held.job_link)
UNION ALL
SELECT *
FROM posting_batches AS held
WHERE NOT EXISTS (
    FROM posting_batches AS later WHERE later.job_link = held.job_link AND later.batch_date > held.batch_date
)

WITH terms AS (
    SELECT DISTINCT lower(term) AS wanted, '(^|[^\pL\pN])' || regexp_escape(lower(term)) || '($|[^\pL\pN])' AS pattern
    FROM word_lists
    WHERE list_name = 'search' AND term <> ''
),
recent AS (
    SELECT DISTINCT *
    FROM posting_records
    WHERE location ILIKE '%egypt%' AND fetched_at > TIMESTAMP '2025-10-19' AND fetched_at <= TIMESTAMP '2025-10-20'
)
SELECT
    record_id, job_link, job_title,
    count(*)::INTEGER AS term_count,
    string_agg(wanted, ', ' ORDER BY wanted) AS matched_terms
FROM recent
JOIN terms ON CASE
    WHEN contains(lower(concat(job_title, job_description)), wanted)
        THEN regexp_matches(lower(job_title), pattern) OR regexp_matches(lower(job_description), pattern)
END
GROUP BY ALL

-- uses: stg_job_postings
WITH RECURSIVE named AS (FROM stg_job_postings WHERE company_name <> ''),
traits AS (
    SELECT company_name, 'at ' || nullif(rtrim(split_part(company_url, '?', 1), '/'), '') AS trait FROM named
    UNION
    SELECT company_name, 'as ' || lower(company_name) FROM named
),
linked AS (
    SELECT DISTINCT a.company_name AS one, b.company_name AS other FROM traits AS a JOIN traits AS b USING (trait)
),
reached AS (
    SELECT one, other FROM linked
    UNION
    SELECT reached.one, linked.other FROM reached JOIN linked ON linked.one = reached.other
)
SELECT one AS company_name, min(other) AS group_name, count(*) AS group_size, sum(own_rows)::BIGINT AS group_rows
FROM reached
JOIN (SELECT company_name AS other, count(DISTINCT row_id) AS own_rows FROM named GROUP BY ALL) USING (other)
GROUP BY one

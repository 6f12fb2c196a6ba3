-- uses: surviving_rows
WITH postings AS MATERIALIZED (
    SELECT
        row_number() OVER () AS posting_no, mapped_onet_title AS occupation, job_description,
        CASE WHEN isfinite(median_salary_egp) AND median_salary_egp > 0 THEN median_salary_egp END AS pay
    FROM surviving_rows
    WHERE job_title <> '' AND company_name <> '' AND mapped_onet_title IS NOT NULL
), sentences AS (
    SELECT posting_no, regexp_extract_all(lower(sentence), '[\pL\pN+#]+(?:\.[\pL\pN+#]+)*') AS words
    FROM postings,
        unnest(string_split(regexp_replace(job_description, '([.!?])[\t-\r\x85\pZ]', '\1' || chr(10), 'g'), chr(10)))
            AS pieces(sentence)
), numbered AS (
    SELECT *, [try_cast(regexp_extract(word, '^([0-9]{1,2})\+?$', 1) AS INTEGER) FOR word IN words] AS numbers
    FROM sentences
    WHERE list_contains(words, 'experience')
), required AS (
    SELECT posting_no, max(least(numbers[place - 1], numbers[place - 2])) AS years_required
    FROM numbered, unnest(range(2, len(words) + 1)) AS places(place)
    WHERE words[place] IN ('year', 'years') AND numbers[place - 1] IS NOT NULL
    GROUP BY posting_no
)
SELECT
    occupation, years_required, count(*) AS postings,
    sum(count(*)) OVER (PARTITION BY occupation ORDER BY years_required NULLS FIRST)
        / sum(count(*)) OVER (PARTITION BY occupation) AS open_share,
    quantile_cont(pay, 0.5) AS median_pay
FROM postings LEFT JOIN required USING (posting_no)
GROUP BY occupation, years_required

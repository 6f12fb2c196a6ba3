-- uses: dim_company, dim_location, dim_date, dim_skills, fact_job_postings, fact_job_posting_skill
WITH fact AS (FROM fact_job_postings), bridge AS (FROM fact_job_posting_skill)
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('dim_company', 'company_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_company GROUP BY company_id HAVING count(company_id) > 1))),
    ('dim_location', 'location_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_location GROUP BY location_id HAVING count(location_id) > 1))),
    ('dim_date', 'date_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_date GROUP BY date_id HAVING count(date_id) > 1))),
    ('fact_job_postings', 'posting_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY posting_id HAVING count(posting_id) > 1))),
    ('dim_company', 'company_id', 'not_null', (SELECT count(*) FROM dim_company WHERE company_id IS NULL)),
    ('dim_location', 'location_id', 'not_null', (SELECT count(*) FROM dim_location WHERE location_id IS NULL)),
    ('dim_date', 'date_id', 'not_null', (SELECT count(*) FROM dim_date WHERE date_id IS NULL)),
    ('dim_skills', 'skill_id', 'not_null', (SELECT count(*) FROM dim_skills WHERE skill_id IS NULL)),
    ('dim_skills', 'skill_name', 'not_null', (SELECT count(*) FROM dim_skills WHERE skill_name IS NULL)),
    ('fact_job_postings', 'posting_id', 'not_null', (SELECT count(*) FROM fact WHERE posting_id IS NULL)),
    ('fact_job_postings', 'company_id', 'not_null', (SELECT count(*) FROM fact WHERE company_id IS NULL)),
    ('fact_job_postings', 'location_id', 'not_null', (SELECT count(*) FROM fact WHERE location_id IS NULL)),
    ('fact_job_postings', 'date_id', 'not_null', (SELECT count(*) FROM fact WHERE date_id IS NULL)),
    ('fact_job_posting_skill', 'posting_id', 'not_null', (SELECT count(*) FROM bridge WHERE posting_id IS NULL)),
    ('fact_job_posting_skill', 'skill_id', 'not_null', (SELECT count(*) FROM bridge WHERE skill_id IS NULL)),
    ('dim_skills', 'skill_type', 'accepted_values',
        (SELECT count(DISTINCT skill_type) FROM dim_skills WHERE skill_type NOT IN ('Soft', 'Hard'))),
    ('fact_job_postings', 'company_id', 'relationships',
        (SELECT count(company_id) FROM fact ANTI JOIN dim_company USING (company_id))),
    ('fact_job_postings', 'location_id', 'relationships',
        (SELECT count(location_id) FROM fact ANTI JOIN dim_location USING (location_id))),
    ('fact_job_postings', 'date_id', 'relationships',
        (SELECT count(date_id) FROM fact ANTI JOIN dim_date USING (date_id))),
    ('fact_job_posting_skill', 'posting_id', 'relationships',
        (SELECT count(posting_id) FROM bridge ANTI JOIN fact USING (posting_id))),
    ('fact_job_posting_skill', 'skill_id', 'relationships',
        (SELECT count(skill_id) FROM bridge ANTI JOIN dim_skills USING (skill_id)))
) AS checks(model, column_name, check_name, failures)

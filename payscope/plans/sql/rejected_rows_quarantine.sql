SELECT row_id, raw.batch_id,
       CASE WHEN typed.usd_text IS NULL THEN 'salary_missing'
            WHEN typed.salary_in_usd IS NULL THEN 'salary_not_number'
            WHEN low IS NULL THEN 'no_fence'
            WHEN typed.salary_in_usd < low THEN 'below_fence'
            WHEN typed.salary_in_usd > high THEN 'above_fence'
            WHEN typed.job_title IS NULL THEN 'title_missing' END AS reason,
       raw.job_title AS raw_job_title, raw.salary_in_usd AS raw_salary_in_usd
FROM salary_rows raw JOIN $typed_rows typed USING (row_id) LEFT JOIN $usd_fence ON true
WHERE reason IS NOT NULL

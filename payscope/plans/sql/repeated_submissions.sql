SELECT row_id, batch_id, first(row_id) OVER copies AS first_row_id,
       first(batch_id) OVER copies AS first_batch_id, row_number() OVER copies AS copy_no
FROM salary_rows
WHERE submitted_at IS NOT NULL
WINDOW copies AS (
    PARTITION BY submitted_at, work_year, job_title, job_category, salary_currency, salary,
                 salary_in_usd, experience_level, employment_type, work_setting, company_location,
                 company_size
    ORDER BY received_at, row_id)
QUALIFY copy_no > 1

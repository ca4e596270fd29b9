-- Every raw row with its texts cleaned and its numbers read.
SELECT * REPLACE (@year(work_year) AS work_year)
FROM (
    SELECT row_id, batch_id, received_at, submitted_at,
           @cleaned(@written(job_title)) AS job_title,
           @cleaned(@written(job_category)) AS job_category,
           @cleaned(@written(experience_level)) AS experience_level,
           @cleaned(@written(employment_type)) AS employment_type,
           @cleaned(@written(company_location)) AS company_location,
           @cleaned(@written(company_size)) AS company_size,
           @cleaned(@written(salary_currency)) AS salary_currency,
           @written(work_setting) AS work_setting,
           @written(salary_in_usd) AS usd_text,
           @number(salary_in_usd) AS salary_in_usd,
           @number(salary) AS salary,
           @number(work_year) AS work_year
    FROM salary_rows
)

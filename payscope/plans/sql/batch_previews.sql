SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY row_id)::INT AS place, row_id,
       count(*) OVER (PARTITION BY batch_id) AS batch_rows,
       @written(job_title) AS job_title, @written(salary_in_usd) AS salary_in_usd,
       @written(experience_level) AS experience_level, @written(work_setting) AS work_setting
FROM salary_rows
QUALIFY place <= 3

SELECT job_title, salary_in_usd, experience_level, work_setting,
       salary_in_usd * $current_euro_rate AS salary_in_eur
FROM $kept_rows

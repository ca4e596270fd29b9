WITH fence AS (
    SELECT @lower_bound(salary_in_usd::DOUBLE) AS low, @upper_bound(salary_in_usd::DOUBLE) AS high
    FROM stored_salaries
)
SELECT row_id, job_title, salary_in_usd, experience_level, work_setting,
       salary_in_usd * 0.94::DOUBLE AS salary_in_eur
FROM $typed_rows JOIN fence ON salary_in_usd BETWEEN low AND high
WHERE job_title IS NOT NULL AND experience_level IS NOT NULL AND salary_in_usd > 0

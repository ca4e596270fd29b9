WITH typed AS $typed_rows,
first_fence AS (SELECT @lower_bound(salary) AS low, @upper_bound(salary) AS high FROM typed),
survivors AS (
    SELECT typed.* FROM typed JOIN first_fence ON salary BETWEEN low AND high
    WHERE isfinite(low) AND isfinite(high)
),
second_fence AS (
    SELECT @lower_bound(salary_in_usd) AS low, @upper_bound(salary_in_usd) AS high FROM survivors
)
SELECT row_id, work_year, job_title, job_category, salary, salary_in_usd, experience_level,
       employment_type, work_setting, company_location, company_size,
       salary_in_usd * 0.94::DOUBLE AS salary_in_eur
FROM survivors JOIN second_fence ON salary_in_usd BETWEEN low AND high
WHERE isfinite(low) AND isfinite(high) AND job_title IS NOT NULL

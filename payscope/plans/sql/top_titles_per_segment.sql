WITH titles AS (
    SELECT experience_level, work_setting, job_title, count(*) AS n_rows,
           @cents(@exact_mean(salary_in_eur)) AS avg_eur
    FROM stored_salaries WHERE job_title IS NOT NULL AND salary_in_eur IS NOT NULL
    GROUP BY 1, 2, 3 HAVING n_rows >= 5
)
SELECT experience_level, work_setting,
       row_number() OVER (
           PARTITION BY experience_level, work_setting ORDER BY avg_eur DESC, job_title
       )::INT AS place,
       job_title, n_rows, avg_eur
FROM titles
QUALIFY place <= 10

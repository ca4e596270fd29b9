SELECT row_number() OVER (ORDER BY avg_eur DESC NULLS FIRST, job_title NULLS LAST)::INT AS place, *
FROM (
    SELECT job_title, @cents(@exact_mean(salary_in_eur)) AS avg_eur, count(*) AS n_rows
    FROM stored_salaries GROUP BY 1
)
QUALIFY place <= 10

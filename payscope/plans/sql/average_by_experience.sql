SELECT row_number() OVER (
           ORDER BY avg_salary DESC NULLS FIRST, experience_level NULLS LAST)::INT AS place, *
FROM (
    SELECT experience_level, round(@exact_mean(salary_in_eur))::BIGINT AS avg_salary,
           count(*) AS n_rows
    FROM stored_salaries GROUP BY 1
)

SELECT work_setting, count(*) AS n_rows, round(@exact_mean(salary_in_eur))::BIGINT AS avg_salary
FROM stored_salaries
GROUP BY 1

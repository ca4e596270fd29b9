SELECT job_title, currency, rate, count(*) AS n_rows, avg(salary_in_usd) * rate AS avg_pay
FROM stored_salaries JOIN $fx_current_rate ON rate IS NOT NULL
WHERE job_title IS NOT NULL AND salary_in_usd IS NOT NULL
GROUP BY job_title, currency, rate

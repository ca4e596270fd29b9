SELECT job_title, count(*) AS n_rows, avg(salary_in_eur) AS avg_eur, min(salary_in_eur) AS min_eur,
       quantile_cont(salary_in_eur, 0.25) AS p25_eur, median(salary_in_eur) AS median_eur,
       quantile_cont(salary_in_eur, 0.75) AS p75_eur, max(salary_in_eur) AS max_eur
FROM $kept_rows
GROUP BY job_title

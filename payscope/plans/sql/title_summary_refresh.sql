SELECT job_title, experience_level, count(*) AS n_rows,
       count(*) FILTER (id NOT IN (SELECT id FROM stored_salaries)) AS n_added,
       @cents(@exact_mean(salary_in_eur)) AS avg_eur,
       @cents(min(salary_in_eur)) AS min_eur, @cents(max(salary_in_eur)) AS max_eur,
       @cents(stddev_samp(salary_in_eur)) AS stddev_eur
FROM $salary_load_append
GROUP BY job_title, experience_level

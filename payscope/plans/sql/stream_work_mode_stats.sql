SELECT work_setting, count(*) AS n_rows, @cents(@exact_mean(salary_in_eur)) AS avg_eur,
       @cents(min(salary_in_eur)) AS min_eur, @cents(max(salary_in_eur)) AS max_eur,
       @cents(stddev_samp(salary_in_eur)) AS stddev_eur,
       @cents(@exact_mean(if(experience_level = 'senior', salary_in_eur, NULL))) AS avg_senior,
       @cents(@exact_mean(if(experience_level = 'mid', salary_in_eur, NULL))) AS avg_mid,
       @cents(@exact_mean(if(experience_level = 'entry', salary_in_eur, NULL))) AS avg_entry
FROM stored_salaries
GROUP BY work_setting

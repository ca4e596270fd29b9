SELECT row_number() OVER (
           ORDER BY list_position(['entry', 'mid', 'senior', 'executive'], experience_level)
                    NULLS LAST, experience_level NULLS LAST)::INT AS place,
       experience_level, @cents(@exact_mean(salary_in_eur)) AS avg_eur,
       @cents(min(salary_in_eur)) AS min_eur, @cents(max(salary_in_eur)) AS max_eur,
       @cents(stddev_samp(salary_in_eur)) AS stddev_eur, count(*) AS n_rows
FROM stored_salaries
GROUP BY experience_level

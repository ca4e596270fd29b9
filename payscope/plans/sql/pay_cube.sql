SELECT grouping(job_category, company_location, company_size, employment_type)::INT AS rolled_up,
       job_category, company_location, company_size, employment_type,
       count(*) AS n_rows, avg(salary_in_eur) AS avg_eur
FROM $kept_rows
GROUP BY CUBE (job_category, company_location, company_size, employment_type)
HAVING n_rows > 0

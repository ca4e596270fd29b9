WITH levels AS (
    SELECT job_title, experience_level AS level, count(*) AS n,
           median(salary_in_eur::DOUBLE) AS pay,
           list_position(['entry', 'mid', 'senior', 'executive'], experience_level) AS step
    FROM stored_salaries WHERE salary_in_eur > 0 GROUP BY 1, 2
)
SELECT a.job_title, a.level AS from_level, b.level AS to_level, a.n AS n_from, b.n AS n_to,
       a.pay AS median_from, b.pay AS median_to, b.pay / a.pay AS pay_ratio
FROM levels a JOIN levels b ON a.job_title = b.job_title AND a.step + 1 = b.step

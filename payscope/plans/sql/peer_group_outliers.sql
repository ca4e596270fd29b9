WITH counted AS (SELECT * FROM $typed_rows WHERE isfinite(salary_in_usd) AND job_title IS NOT NULL),
peers AS (
    SELECT job_title AS title, experience_level AS level, count(*) AS n_peers,
           @lower_bound(salary_in_usd) AS lower_bound, @upper_bound(salary_in_usd) AS upper_bound
    FROM counted GROUP BY 1, 2
)
SELECT row_id, job_title, experience_level, salary_in_usd, lower_bound, upper_bound, n_peers
FROM counted JOIN peers ON job_title = title AND experience_level IS NOT DISTINCT FROM level
WHERE salary_in_usd NOT BETWEEN lower_bound AND upper_bound

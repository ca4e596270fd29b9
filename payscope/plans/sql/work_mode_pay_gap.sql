WITH counted AS (
    SELECT * FROM stored_salaries
    WHERE job_title IS NOT NULL AND experience_level IS NOT NULL AND salary_in_eur > 0
),
in_person AS (SELECT * FROM counted WHERE work_setting = 'In-person'),
by_title AS (
    SELECT job_title, experience_level, avg(salary_in_eur) AS benchmark FROM in_person GROUP BY 1, 2
),
by_level AS (SELECT experience_level, avg(salary_in_eur) AS plain FROM in_person GROUP BY 1)
SELECT experience_level, work_setting, count(*) AS n_rows, count(benchmark) AS n_matched,
       avg(salary_in_eur) FILTER (benchmark IS NOT NULL) AS avg_eur,
       avg(benchmark) AS benchmark_eur, avg_eur / benchmark_eur AS like_for_like_ratio,
       avg(salary_in_eur) / min(plain) AS plain_ratio
FROM counted
LEFT JOIN by_title USING (job_title, experience_level)
LEFT JOIN by_level USING (experience_level)
WHERE work_setting IN ('Remote', 'Hybrid')
GROUP BY 1, 2

WITH typed AS $typed_rows,
donors AS (SELECT * FROM typed WHERE isfinite(salary_in_usd) AND salary_in_usd > 0),
near AS (
    SELECT job_title, experience_level, count(*) AS n, median(salary_in_usd) AS usd
    FROM donors GROUP BY 1, 2 HAVING n >= 5
),
wide AS (
    SELECT job_title, count(*) AS n, median(salary_in_usd) AS usd
    FROM donors GROUP BY 1 HAVING n >= 5
)
SELECT row_id,
       CASE WHEN near.n > 0 THEN 'title_level' WHEN wide.n > 0 THEN 'title' ELSE 'all' END AS basis,
       coalesce(near.n, wide.n, (SELECT count(*) FROM donors)) AS n_donors,
       coalesce(near.usd, wide.usd, (SELECT median(salary_in_usd) FROM donors)) AS filled_usd
FROM typed LEFT JOIN near USING (job_title, experience_level) LEFT JOIN wide USING (job_title)
WHERE salary_in_usd IS NULL

WITH old AS (
    SELECT job_title, count(*) AS n, avg(salary_in_usd) AS mean FROM stored_salaries GROUP BY 1
),
new AS (SELECT job_title, count(*) AS n, avg(salary_in_usd) AS mean FROM $kept_rows GROUP BY 1)
SELECT job_title,
       CASE WHEN new.n IS NULL THEN 'old_only' WHEN old.n IS NULL THEN 'new_only'
            ELSE 'both' END AS presence,
       coalesce(old.n, 0) AS n_old, coalesce(new.n, 0) AS n_new,
       old.mean AS avg_old_usd, new.mean AS avg_new_usd
FROM old FULL JOIN new USING (job_title)

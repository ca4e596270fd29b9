WITH years AS (
    SELECT job_category, work_year, count(*) AS n_rows, avg(salary_in_eur) AS avg_eur,
           count(*) FILTER (work_setting = 'Remote') / count(*) AS remote_share
    FROM $kept_rows WHERE work_year IS NOT NULL GROUP BY 1, 2
)
SELECT this.*, this.avg_eur / earlier.avg_eur AS pay_ratio
FROM years this
LEFT JOIN years earlier
    ON earlier.job_category IS NOT DISTINCT FROM this.job_category
    AND earlier.work_year + 1 = this.work_year AND earlier.avg_eur > 0

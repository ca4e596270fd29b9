WITH everyone AS (
    SELECT row_id, job_title, salary_in_usd AS usd, 0 AS stored FROM $typed_rows
    WHERE isfinite(salary_in_usd) AND job_title IS NOT NULL
    UNION ALL
    SELECT NULL, @cleaned(job_title), salary_in_usd::VARCHAR::DOUBLE, 1 FROM stored_salaries
    WHERE salary_in_usd IS NOT NULL
)
SELECT row_id, sum(stored) OVER (PARTITION BY job_title)::BIGINT AS n_peers,
       (sum(stored) OVER (PARTITION BY job_title ORDER BY usd)
        - sum(stored) OVER (PARTITION BY job_title, usd) / 2) / nullif(n_peers, 0) AS title_position,
       (sum(stored) OVER (ORDER BY usd) - sum(stored) OVER (PARTITION BY usd) / 2)
        / nullif(sum(stored) OVER (), 0) AS market_position
FROM everyone
QUALIFY stored = 0

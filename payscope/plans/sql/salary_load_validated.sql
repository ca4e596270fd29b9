WITH typed AS $typed_rows,
fences AS (
    SELECT batch_id, @lower_bound(salary_in_usd) AS low, @upper_bound(salary_in_usd) AS high
    FROM typed GROUP BY batch_id
),
judged AS (
    SELECT *, isfinite(low) AND isfinite(high) AND salary_in_usd BETWEEN low AND high
              AND job_title IS NOT NULL AS kept
    FROM typed JOIN fences USING (batch_id)
)
SELECT batch_id, count(*) AS n_read, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (kept AND experience_level IS NULL) AS n_null_level,
       count(*) FILTER (kept AND salary_in_usd <= 0) AS n_not_positive,
       n_null_level = 0 AND n_not_positive = 0 AS passed,
       if(passed, n_kept, 0) AS n_loaded,
       if(passed, coalesce(sum(salary_in_usd * 0.94::DOUBLE) FILTER (kept), 0), 0) AS total_eur
FROM judged
GROUP BY batch_id

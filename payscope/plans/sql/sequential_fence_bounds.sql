WITH typed AS $typed_rows,
first_fence AS (SELECT @lower_bound(salary) AS low, @upper_bound(salary) AS high FROM typed),
entering AS (
    SELECT 'salary' AS column_name, salary AS value FROM typed
    UNION ALL
    SELECT 'salary_in_usd', salary_in_usd FROM typed JOIN first_fence ON salary BETWEEN low AND high
    WHERE isfinite(low) AND isfinite(high)
),
fences AS (
    SELECT column_name, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.95) AS p95,
           @lower_bound(value) AS lower_bound, @upper_bound(value) AS upper_bound
    FROM entering GROUP BY column_name HAVING isfinite(lower_bound) AND isfinite(upper_bound)
)
SELECT column_name, count(entering.column_name) AS n_in, n_in - count(value) AS n_null,
       p05, p95, lower_bound, upper_bound,
       count(*) FILTER (value < lower_bound) AS n_below,
       count(*) FILTER (value > upper_bound) AS n_above,
       count(*) FILTER (value BETWEEN lower_bound AND upper_bound) AS n_kept
FROM (VALUES ('salary'), ('salary_in_usd')) names (column_name)
LEFT JOIN entering USING (column_name)
LEFT JOIN fences USING (column_name)
GROUP BY column_name, p05, p95, lower_bound, upper_bound

SELECT column_name, count(row_id) FILTER (text IS NULL) AS n_missing,
       count(text) FILTER (number IS NULL) AS n_not_number,
       count(*) FILTER (isinf(number)) AS n_infinite, count(finite) AS n_finite,
       avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value, min(finite) AS min_value,
       quantile_cont(finite, 0.25) AS p25, quantile_cont(finite, 0.5) AS p50,
       quantile_cont(finite, 0.75) AS p75, max(finite) AS max_value
FROM (SELECT *, CASE WHEN isfinite(number) THEN number END AS finite FROM $numeric_cells)
RIGHT JOIN (VALUES ('salary'), ('salary_in_usd'), ('work_year')) names (column_name)
    USING (column_name)
GROUP BY column_name

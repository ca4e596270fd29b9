-- The fence of the main load; no row if it has no finite bounds.
SELECT @lower_bound(salary_in_usd) AS low, @upper_bound(salary_in_usd) AS high
FROM $typed_rows
HAVING isfinite(low) AND isfinite(high)

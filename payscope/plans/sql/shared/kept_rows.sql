-- The rows that the main load keeps, at the fallback rate.
SELECT *, salary_in_usd * 0.94::DOUBLE AS salary_in_eur
FROM $fenced_rows
WHERE job_title IS NOT NULL

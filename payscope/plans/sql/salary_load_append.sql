SELECT * FROM stored_salaries
UNION ALL
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM stored_salaries) AS id)
FROM $salary_load_declared

-- One row for each raw row and numeric column.
SELECT row_id, batch_id, column_name, @written(raw) AS text, @number(raw) AS number
FROM salary_rows UNPIVOT INCLUDE NULLS (raw FOR column_name IN (salary, salary_in_usd, work_year))

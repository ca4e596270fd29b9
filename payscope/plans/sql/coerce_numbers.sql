SELECT row_id, salary, salary_in_usd, work_year FROM $typed_rows

SELECT row_id, job_title, job_category, experience_level, @cleaned(work_setting) AS work_setting
FROM $typed_rows

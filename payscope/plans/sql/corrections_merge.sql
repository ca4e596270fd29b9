WITH winners AS (
    SELECT * FROM $valid_corrections
    QUALIFY row_number() OVER (
        PARTITION BY salary_id ORDER BY changed_at DESC, correction_id DESC) = 1
)
SELECT * FROM stored_salaries WHERE id NOT IN (SELECT salary_id FROM winners)
UNION ALL
SELECT salary_id, job_title, salary_in_usd,
       CAST(salary_in_usd::DECIMAL(30, 2) * 0.94 AS DECIMAL(18, 4)), experience_level, work_setting
FROM winners WHERE change_kind = 'upsert'

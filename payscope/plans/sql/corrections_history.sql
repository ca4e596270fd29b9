WITH events AS (
    SELECT *, 'upsert' AS change_kind FROM stored_salaries
    UNION ALL BY NAME
    SELECT *, salary_id AS id FROM $valid_corrections
),
ended AS (
    SELECT *, lead(changed_at) OVER (
        PARTITION BY id ORDER BY changed_at NULLS FIRST, correction_id) AS valid_to
    FROM events
)
SELECT id,
       row_number() OVER (
           PARTITION BY id ORDER BY changed_at NULLS FIRST, correction_id) AS version_no,
       correction_id, changed_at AS valid_from, valid_to,
       job_title, salary_in_usd, experience_level, work_setting
FROM ended
WHERE change_kind = 'upsert'

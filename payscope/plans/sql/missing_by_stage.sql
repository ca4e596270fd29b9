WITH stages AS (
    SELECT 'read' AS stage, * FROM $typed_rows
    UNION ALL BY NAME SELECT 'fenced' AS stage, * FROM $fenced_rows
    UNION ALL BY NAME SELECT 'final' AS stage, * FROM $kept_rows
)
SELECT stage, column_name, count(*) - count(value) AS n_null, count(*) AS n_rows
FROM (SELECT stage, job_title, usd_text AS salary_in_usd, experience_level, work_setting FROM stages)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (job_title, salary_in_usd, experience_level, work_setting))
GROUP BY stage, column_name
HAVING n_null > 0

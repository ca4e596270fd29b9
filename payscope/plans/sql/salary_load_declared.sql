WITH typed AS (
    SELECT row_id, job_title, experience_level, work_setting,
           TRY_CAST(usd_text AS DECIMAL(18, 2)) AS usd,
           TRY_CAST(usd::DECIMAL(30, 2) * 0.94 AS DECIMAL(18, 4)) AS eur
    FROM $kept_rows
)
SELECT row_number() OVER (ORDER BY row_id) AS id, job_title, usd AS salary_in_usd,
       eur AS salary_in_eur, experience_level, work_setting
FROM typed
WHERE eur IS NOT NULL AND length(job_title) <= 255
  AND coalesce(length(experience_level), 0) <= 50 AND coalesce(length(work_setting), 0) <= 50

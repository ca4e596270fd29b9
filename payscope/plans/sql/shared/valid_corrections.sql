-- Each valid correction once, with title and level cleaned.
SELECT DISTINCT * REPLACE (@cleaned(job_title) AS job_title,
                           @cleaned(experience_level) AS experience_level)
FROM salary_corrections
WHERE salary_id IS NOT NULL AND changed_at IS NOT NULL
  AND (change_kind = 'delete'
       OR change_kind = 'upsert' AND job_title IS NOT NULL AND experience_level IS NOT NULL
          AND salary_in_usd > 0)

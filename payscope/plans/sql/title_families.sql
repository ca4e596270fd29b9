WITH titles AS (
    SELECT job_title, count(*) AS n_rows FROM $typed_rows WHERE job_title IS NOT NULL GROUP BY 1
),
rules AS (SELECT rule_no, job_family, @cleaned(keyword) AS fragment FROM title_keywords)
SELECT job_title, min(rule_no) AS rule_no, arg_min(job_family, rule_no) AS job_family, n_rows
FROM titles LEFT JOIN rules ON fragment <> '' AND contains(job_title, fragment)
GROUP BY job_title, n_rows

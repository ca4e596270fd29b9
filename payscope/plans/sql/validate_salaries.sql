WITH datasets AS (
    SELECT 'raw' AS dataset, job_title, salary_in_usd, experience_level FROM $typed_rows
    UNION ALL SELECT 'cleaned', job_title, salary_in_usd, experience_level FROM $kept_rows
    UNION ALL SELECT 'stored', job_title, salary_in_usd, experience_level FROM stored_salaries
),
faults AS (
    SELECT dataset, (salary_in_usd > 0) IS NOT TRUE AS unpaid,
           job_title IS NULL OR salary_in_usd IS NULL OR experience_level IS NULL AS incomplete
    FROM datasets
),
counts AS (
    SELECT dataset, count(unpaid) AS n_rows, 0::BIGINT AS columns_present,
           count(*) FILTER (incomplete) AS no_nulls, count(*) FILTER (unpaid) AS positive_salary,
           count(*) FILTER (incomplete OR unpaid) AS overall
    FROM (VALUES ('raw'), ('cleaned'), ('stored')) names (dataset) LEFT JOIN faults USING (dataset)
    GROUP BY dataset
)
SELECT dataset, check_name, n_rows, n_bad, n_bad = 0 AS passed
FROM counts UNPIVOT (n_bad FOR check_name IN (columns_present, no_nulls, positive_salary, overall))

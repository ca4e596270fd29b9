WITH changes AS (SELECT *, @day(changed_at) AS changed_on FROM $valid_corrections),
days AS (SELECT DISTINCT changed_on AS as_of_day FROM changes),
versions AS (
    SELECT as_of_day, id, NULL AS changed_at, NULL AS correction_id, 'upsert' AS change_kind,
           experience_level, salary_in_eur
    FROM days, stored_salaries
    UNION ALL
    SELECT as_of_day, salary_id, changed_at, correction_id, change_kind, experience_level,
           salary_in_usd::DECIMAL(30, 2) * 0.94
    FROM days JOIN changes ON changed_on <= as_of_day
),
standing AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY as_of_day, id ORDER BY changed_at DESC NULLS LAST, correction_id DESC) = 1
)
SELECT as_of_day, experience_level, count(*) AS n_rows, avg(salary_in_eur) AS avg_eur
FROM standing WHERE change_kind = 'upsert'
GROUP BY ALL

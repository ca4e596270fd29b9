WITH revalued AS (
    SELECT id, salary_in_eur AS old_eur,
           CAST(salary_in_usd::DECIMAL(19, 2) * $current_euro_rate::VARCHAR::DECIMAL(19, 15)
                AS DECIMAL(18, 4)) AS converted
    FROM stored_salaries
)
SELECT id, old_eur, coalesce(converted, old_eur) AS new_eur,
       old_eur IS DISTINCT FROM new_eur AS changed
FROM revalued

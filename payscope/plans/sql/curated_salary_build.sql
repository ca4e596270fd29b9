WITH screened AS (
    SELECT row_id, job_title, coalesce(salary_in_usd, recovered_usd) AS amount,
           salary_in_usd IS NULL AS recovered,
           CASE WHEN row_id IN (SELECT row_id FROM $repeated_submissions) THEN 'copy'
                WHEN batch_id IN (SELECT batch_id FROM $batch_pay_drift WHERE drifted) THEN 'drifted'
                WHEN (amount > 0 AND isfinite(amount)) IS NOT TRUE THEN 'no_salary'
                WHEN job_title IS NULL OR experience_level IS NULL THEN 'incomplete'
           END AS set_aside
    FROM $typed_rows LEFT JOIN $recover_unreadable_salaries USING (row_id)
),
fence AS (
    SELECT @lower_bound(amount) AS low, @upper_bound(amount) AS high
    FROM screened WHERE set_aside IS NULL
),
loaded AS (
    SELECT row_id, job_title, job_family, experience_level, work_setting, amount AS salary_in_usd,
           recovered, amount * rate AS salary_in_eur
    FROM screened
    JOIN fence ON amount BETWEEN low AND high AND isfinite(low) AND isfinite(high)
    JOIN $title_families USING (job_title)
    JOIN $standardize_levels_and_modes USING (row_id)
    JOIN $convert_at_submission_time USING (row_id)
    WHERE set_aside IS NULL
)
SELECT row_id, coalesce(set_aside, if(loaded.row_id IS NULL, 'outlier', 'loaded')) AS outcome,
       loaded.* EXCLUDE (row_id)
FROM screened LEFT JOIN loaded USING (row_id)

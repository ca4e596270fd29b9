WITH placed AS (
    SELECT floor(epoch_us(received_at) / 21600000000) - unnest([0, 1, 2, 3]) AS slot,
           job_title IS NULL OR experience_level IS NULL OR salary_in_usd IS NULL AS incomplete,
           (salary_in_usd > 0) IS NOT TRUE AS unpaid
    FROM $typed_rows
)
SELECT to_timestamp(slot * 21600) AS window_start, count(*) AS n_rows,
       count(*) FILTER (incomplete) AS n_null_required, count(*) FILTER (unpaid) AS n_not_positive,
       count(*) FILTER (NOT incomplete AND NOT unpaid) / count(*) AS valid_share
FROM placed
GROUP BY slot

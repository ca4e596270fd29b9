WITH usual AS (
    SELECT salary_currency, work_year, median(salary / salary_in_usd) AS rate
    FROM $typed_rows
    WHERE salary > 0 AND isfinite(salary) AND salary_in_usd > 0 AND isfinite(salary_in_usd)
    GROUP BY ALL
),
readings AS (
    SELECT row_id, raw.salary_in_usd AS raw_salary_in_usd,
           regexp_replace(@cleaned(usd_text), '^[$]| ?usd\z', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '(\d+|\d{1,3}([,_ ]\d{3})+)(\.\d+)?k?')
                THEN TRY_CAST(regexp_replace(bare, '[^0-9.]', '', 'g') AS DOUBLE)
                     * CASE WHEN bare LIKE '%k' THEN 1000 ELSE 1 END
           END AS noted,
           typed.salary / usual.rate AS converted
    FROM $typed_rows typed
    LEFT JOIN usual USING (salary_currency, work_year)
    JOIN salary_rows raw USING (row_id)
    WHERE typed.salary_in_usd IS NULL
)
SELECT row_id, raw_salary_in_usd,
       CASE WHEN noted > 0 AND isfinite(noted) THEN 'notation'
            WHEN converted > 0 AND isfinite(converted) THEN 'local_amount'
       END AS basis,
       CASE basis WHEN 'notation' THEN noted WHEN 'local_amount' THEN converted END AS recovered_usd,
       CASE WHEN basis IS NOT NULL THEN (recovered_usd BETWEEN low AND high) IS TRUE END AS in_fence
FROM readings LEFT JOIN $usd_fence ON true

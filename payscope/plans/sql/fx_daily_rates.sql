WITH calls AS (SELECT *, @day(fetched_at) AS rate_day FROM $fx_parse_responses),
calendar AS (
    SELECT currency,
           unnest(generate_series(min(rate_day), max(rate_day), INTERVAL 1 DAY))::DATE AS rate_day
    FROM calls GROUP BY currency
),
days AS (
    SELECT currency, rate_day, count(response_id) AS n_calls, count(rate) AS n_usable,
           min(rate) AS min_rate, max(rate) AS max_rate
    FROM calendar LEFT JOIN calls USING (currency, rate_day) GROUP BY 1, 2
),
closings AS (
    SELECT currency, rate_day AS closing_day,
           last(rate ORDER BY fetched_at, response_id) AS closing_rate
    FROM calls WHERE outcome = 'ok' GROUP BY 1, 2
)
SELECT days.*, closing_rate, closing_day
FROM days ASOF LEFT JOIN closings ON days.currency = closings.currency AND rate_day >= closing_day

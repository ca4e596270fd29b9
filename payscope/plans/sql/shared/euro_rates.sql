-- The deciding usable euro response of each instant.
SELECT fetched_at, max(response_id) AS response_id, arg_max(rate, response_id) AS rate
FROM $fx_parse_responses
WHERE outcome = 'ok' AND currency = 'EUR'
GROUP BY fetched_at

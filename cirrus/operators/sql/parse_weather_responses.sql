-- Acceptance of each distinct landed weather API response, with the reason when rejected.
WITH {weather_responses}
SELECT poll_id, city, state, fetched_at::TIMESTAMP AS fetched_at, reason IS NULL AS accepted, reason FROM resp_parsed

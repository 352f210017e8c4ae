-- Stored forecasts whose change message differs from the recomputed one.
WITH e AS (SELECT *, CASE WHEN current_weather_code = forecast_weather_code THEN 'Expect conditions to continue'
                          ELSE 'Expect weather to change - ' || current_summary || ' to ' || forecast_summary END AS expected_message
           FROM forecast_comparison)
SELECT event_id, city, state, "current_time"::TIMESTAMP AS "current_time", forecast_hour::TIMESTAMP AS forecast_hour, message, expected_message
FROM e WHERE message IS DISTINCT FROM expected_message

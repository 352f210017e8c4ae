-- Forecast keys held more than once: rows, distinct versions and distinct event ids.
WITH v AS (SELECT * EXCLUDE (created_at) FROM forecast_comparison)
SELECT city, state, "current_time"::TIMESTAMP AS "current_time", forecast_hour::TIMESTAMP AS forecast_hour, count(*) AS rows,
       count(DISTINCT v) AS versions, count(DISTINCT event_id) AS event_ids
FROM v GROUP BY city, state, "current_time", forecast_hour HAVING count(*) >= 2

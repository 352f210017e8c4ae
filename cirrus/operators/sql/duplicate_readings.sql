-- Location-times stored under more than one event id.
SELECT city, state, recorded_at::TIMESTAMP AS recorded_at, count(DISTINCT event_id) AS event_ids, count(*) AS rows,
       min(temperature_f) AS min_temp, max(temperature_f) AS max_temp
FROM current_weather GROUP BY ALL HAVING count(DISTINCT event_id) >= 2

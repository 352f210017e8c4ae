-- Hourly statistics over the observation table upserted from the whole message log.
WITH {observation_messages},
obs_table AS (
  SELECT event_id,
    arg_min(city, ("timestamp", "partition", "offset")) AS city, arg_min(state, ("timestamp", "partition", "offset")) AS state,
    arg_max(r_temperature_f, ("timestamp", "partition", "offset")) AS temperature_f,
    arg_max(humidity, ("timestamp", "partition", "offset")) AS humidity,
    arg_max(summary, ("timestamp", "partition", "offset")) AS summary,
    arg_max(recorded_at, ("timestamp", "partition", "offset")) AS recorded_at,
    max(("timestamp", "partition", "offset")) AS last_seq
  FROM obs_validated WHERE reason IS NULL GROUP BY event_id)
SELECT city, state, date_trunc('hour', recorded_at) AS hour, count(*) AS readings, avg(temperature_f)::DOUBLE AS avg_temp,
       max(temperature_f) AS max_temp, min(temperature_f) AS min_temp
FROM obs_table GROUP BY ALL

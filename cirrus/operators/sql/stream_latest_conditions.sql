-- Latest reading per location of the upserted observation table; equal times go to the latest arrival.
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
SELECT city, state, arg_max(event_id, (recorded_at, last_seq)) AS event_id, max(recorded_at) AS recorded_at,
       arg_max(temperature_f, (recorded_at, last_seq)) AS temperature_f, arg_max(humidity, (recorded_at, last_seq)) AS humidity,
       arg_max(summary, (recorded_at, last_seq)) AS summary
FROM obs_table GROUP BY city, state

-- Observation table from accepted messages with each event's first and last arrival.
WITH {observation_messages},
a AS (SELECT *, struct_pack(t := "timestamp", p := "partition", o := "offset") AS seq
      FROM obs_validated WHERE reason IS NULL)
SELECT event_id,
  arg_min(city, seq) AS city, arg_min(state, seq) AS state,
  arg_max(r_temperature_f, seq) AS temperature_f, arg_max(humidity, seq) AS humidity,
  arg_max(r_pressure_hpa, seq) AS pressure_hpa, arg_max(r_wind_speed_mph, seq) AS wind_speed_mph,
  arg_max(r_precipitation_inch, seq) AS precipitation_inch, arg_max(weather_code, seq) AS weather_code,
  arg_max(summary, seq) AS summary, arg_max(recorded_at, seq) AS recorded_at,
  min(seq).t::TIMESTAMP AS first_arrival, min(seq).p AS first_partition, min(seq).o AS first_offset,
  max(seq).t::TIMESTAMP AS last_arrival, max(seq).p AS last_partition, max(seq).o AS last_offset
FROM a GROUP BY event_id

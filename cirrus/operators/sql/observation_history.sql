-- Versions of each observation in the message log, with their periods of validity.
WITH {observation_messages},
a AS (SELECT DISTINCT * FROM obs_validated WHERE reason IS NULL),
m AS (SELECT *, row("r_temperature_f", humidity, "r_pressure_hpa", "r_wind_speed_mph", "r_precipitation_inch", weather_code, summary, recorded_at) AS v FROM a),
d AS (SELECT *, lag(v) OVER w AS before, first_value(city) OVER w AS c0, first_value(state) OVER w AS s0 FROM m
      WINDOW w AS (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset"))
SELECT event_id, c0 AS city, s0 AS state, (row_number() OVER w)::INT AS version, "r_temperature_f" AS temperature_f, humidity,
       "r_pressure_hpa" AS pressure_hpa, "r_wind_speed_mph" AS wind_speed_mph, "r_precipitation_inch" AS precipitation_inch,
       weather_code, summary, recorded_at, "timestamp"::TIMESTAMP AS valid_from, (lead("timestamp") OVER w)::TIMESTAMP AS valid_to
FROM d WHERE before IS NULL OR before IS DISTINCT FROM v
WINDOW w AS (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset")

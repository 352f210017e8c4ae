-- Hourly mean temperatures of each location, with the hours between two observed ones on a straight line.
WITH h AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hour, avg(temperature_f::DOUBLE) AS v
           FROM current_weather WHERE temperature_f IS NOT NULL GROUP BY ALL),
g AS (SELECT city, state, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour
      FROM (SELECT city, state, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY ALL)),
b AS (SELECT g.*, a.hour AS h0, a.v AS v0 FROM g ASOF JOIN h a ON g.city = a.city AND g.state = a.state AND g.hour >= a.hour),
c AS (SELECT b.*, z.hour AS h1, z.v AS v1 FROM b ASOF JOIN h z ON b.city = z.city AND b.state = z.state AND b.hour <= z.hour)
SELECT city, state, hour::TIMESTAMP AS hour,
       CASE WHEN h0 = hour THEN v0 ELSE v0 + (v1 - v0) * date_diff('hour', h0, hour) / date_diff('hour', h0, h1) END AS temperature,
       h0 = hour AS observed
FROM c

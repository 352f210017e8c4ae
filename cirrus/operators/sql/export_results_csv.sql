-- The 24-hour regional summary as CSV text columns.
WITH r(state, region) AS (VALUES
  ('ME','Northeast'),('NH','Northeast'),('VT','Northeast'),('MA','Northeast'),('RI','Northeast'),('CT','Northeast'),('NY','Northeast'),('NJ','Northeast'),('PA','Northeast'),
  ('OH','Midwest'),('IN','Midwest'),('IL','Midwest'),('MI','Midwest'),('WI','Midwest'),('MN','Midwest'),('IA','Midwest'),('MO','Midwest'),('ND','Midwest'),('SD','Midwest'),('NE','Midwest'),('KS','Midwest'),
  ('DE','South'),('MD','South'),('VA','South'),('WV','South'),('NC','South'),('SC','South'),('GA','South'),('FL','South'),('KY','South'),('TN','South'),('AL','South'),('MS','South'),('AR','South'),('LA','South'),
  ('MT','Southwest'),('ID','Southwest'),('WY','Southwest'),('NV','Southwest'),('UT','Southwest'),('CO','Southwest'),('AZ','Southwest'),('NM','Southwest'),('OK','Southwest'),('TX','Southwest'),
  ('WA','West'),('OR','West'),('CA','West'),('AK','West'),('HI','West')),
o AS (SELECT c.*, r.region FROM current_weather c JOIN r ON c.state = r.state
      WHERE c.recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR),
m AS (SELECT region, arg_min(summary, (-k, summary)) AS most_common_weather
      FROM (SELECT region, summary, count(*) AS k FROM o GROUP BY ALL) GROUP BY region),
g AS (SELECT region, count(DISTINCT (city, state)) AS locations,
             sum(CAST(temperature_f * 100 AS HUGEINT)) AS st, count(temperature_f) AS nt,
             max(temperature_f) AS mx, min(temperature_f) AS mn,
             sum(CAST(humidity AS HUGEINT) * 100) AS sh, count(humidity) AS nh,
             sum(CAST(wind_speed_mph * 100 AS HUGEINT)) AS sw, count(wind_speed_mph) AS nw
      FROM o GROUP BY region)
SELECT g.region, locations::VARCHAR AS locations,
  (CASE WHEN nt > 0 THEN (sign(st) * ((2 * abs(st) + nt) // (2 * nt)) / 100)::DECIMAL(18,2) END)::VARCHAR AS avg_temp,
  mx::DECIMAL(18,2)::VARCHAR AS max_temp, mn::DECIMAL(18,2)::VARCHAR AS min_temp,
  (CASE WHEN nh > 0 THEN (sign(sh) * ((2 * abs(sh) + nh) // (2 * nh)) / 100)::DECIMAL(18,2) END)::VARCHAR AS avg_humidity,
  (CASE WHEN nw > 0 THEN (sign(sw) * ((2 * abs(sw) + nw) // (2 * nw)) / 100)::DECIMAL(18,2) END)::VARCHAR AS avg_wind_speed,
  most_common_weather
FROM g JOIN m USING (region)

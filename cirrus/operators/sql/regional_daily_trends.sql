-- Daily temperature statistics per region over 30 days.
WITH r(state, region) AS (VALUES
  ('ME','Northeast'),('NH','Northeast'),('VT','Northeast'),('MA','Northeast'),('RI','Northeast'),('CT','Northeast'),('NY','Northeast'),('NJ','Northeast'),('PA','Northeast'),
  ('OH','Midwest'),('IN','Midwest'),('IL','Midwest'),('MI','Midwest'),('WI','Midwest'),('MN','Midwest'),('IA','Midwest'),('MO','Midwest'),('ND','Midwest'),('SD','Midwest'),('NE','Midwest'),('KS','Midwest'),
  ('DE','South'),('MD','South'),('VA','South'),('WV','South'),('NC','South'),('SC','South'),('GA','South'),('FL','South'),('KY','South'),('TN','South'),('AL','South'),('MS','South'),('AR','South'),('LA','South'),
  ('MT','Southwest'),('ID','Southwest'),('WY','Southwest'),('NV','Southwest'),('UT','Southwest'),('CO','Southwest'),('AZ','Southwest'),('NM','Southwest'),('OK','Southwest'),('TX','Southwest'),
  ('WA','West'),('OR','West'),('CA','West'),('AK','West'),('HI','West'))
SELECT region, date_trunc('day', c.recorded_at::TIMESTAMP) AS day, count(DISTINCT (city, c.state)) AS locations, count(*) AS readings,
       avg(temperature_f)::DOUBLE AS avg_temp, min(temperature_f) AS min_temp, max(temperature_f) AS max_temp
FROM current_weather c JOIN r ON c.state = r.state
WHERE c.recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY
GROUP BY ALL

-- Weather statistics of every place and period, straight from the readings.
WITH r(state, region) AS (VALUES
  ('ME','Northeast'),('NH','Northeast'),('VT','Northeast'),('MA','Northeast'),('RI','Northeast'),('CT','Northeast'),('NY','Northeast'),('NJ','Northeast'),('PA','Northeast'),
  ('OH','Midwest'),('IN','Midwest'),('IL','Midwest'),('MI','Midwest'),('WI','Midwest'),('MN','Midwest'),('IA','Midwest'),('MO','Midwest'),('ND','Midwest'),('SD','Midwest'),('NE','Midwest'),('KS','Midwest'),
  ('DE','South'),('MD','South'),('VA','South'),('WV','South'),('NC','South'),('SC','South'),('GA','South'),('FL','South'),('KY','South'),('TN','South'),('AL','South'),('MS','South'),('AR','South'),('LA','South'),
  ('MT','Southwest'),('ID','Southwest'),('WY','Southwest'),('NV','Southwest'),('UT','Southwest'),('CO','Southwest'),('AZ','Southwest'),('NM','Southwest'),('OK','Southwest'),('TX','Southwest'),
  ('WA','West'),('OR','West'),('CA','West'),('AK','West'),('HI','West')),
p AS (SELECT c.*, 'location' AS place_level, c.city || ', ' || c.state AS place FROM current_weather c
      UNION ALL SELECT c.*, 'state', c.state FROM current_weather c
      UNION ALL SELECT c.*, 'region', r.region FROM current_weather c JOIN r ON c.state = r.state
      UNION ALL SELECT c.*, 'all', 'all' FROM current_weather c),
t AS (SELECT p.*, u.period, date_trunc(u.period, recorded_at::TIMESTAMP) AS period_start
      FROM p, (VALUES ('hour'), ('day'), ('week'), ('month')) u(period))
SELECT place_level, place, period, period_start::TIMESTAMP AS period_start, count(*) AS readings, avg(temperature_f::DOUBLE) AS avg_temp,
       stddev_samp(temperature_f::DOUBLE) AS stddev_temp, min(temperature_f) AS min_temp, max(temperature_f) AS max_temp,
       avg(humidity::DOUBLE) AS avg_humidity, avg(wind_speed_mph::DOUBLE) AS avg_wind_speed,
       sum(precipitation_inch)::DECIMAL(16,3) AS total_precip
FROM t GROUP BY ALL

-- System counts, regional temperatures of the last day and forecast accuracy of the last week as text rows.
WITH r(state, region) AS (VALUES
  ('ME','Northeast'),('NH','Northeast'),('VT','Northeast'),('MA','Northeast'),('RI','Northeast'),('CT','Northeast'),('NY','Northeast'),('NJ','Northeast'),('PA','Northeast'),
  ('OH','Midwest'),('IN','Midwest'),('IL','Midwest'),('MI','Midwest'),('WI','Midwest'),('MN','Midwest'),('IA','Midwest'),('MO','Midwest'),('ND','Midwest'),('SD','Midwest'),('NE','Midwest'),('KS','Midwest'),
  ('DE','South'),('MD','South'),('VA','South'),('WV','South'),('NC','South'),('SC','South'),('GA','South'),('FL','South'),('KY','South'),('TN','South'),('AL','South'),('MS','South'),('AR','South'),('LA','South'),
  ('MT','Southwest'),('ID','Southwest'),('WY','Southwest'),('NV','Southwest'),('UT','Southwest'),('CO','Southwest'),('AZ','Southwest'),('NM','Southwest'),('OK','Southwest'),('TX','Southwest'),
  ('WA','West'),('OR','West'),('CA','West'),('AK','West'),('HI','West')),
reg AS (SELECT region, sum(CAST(temperature_f * 100 AS HUGEINT)) AS st, count(temperature_f) AS nt,
               max(temperature_f) AS mx, min(temperature_f) AS mn
        FROM current_weather c JOIN r USING (state)
        WHERE c.recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR GROUP BY region),
f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, temperature_f, forecast_summary
      FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f, summary FROM current_weather
      WHERE temperature_f IS NOT NULL),
p AS (SELECT f.city, f.state, CAST(abs(f.temperature_f - o.temperature_f) * 100 AS HUGEINT) AS e,
             (f.forecast_summary = o.summary)::INT AS hit
      FROM f JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr),
acc AS (SELECT city, state, count(*) AS n, (2 * sum(e) + count(*)) // (2 * count(*)) AS err_h,
               (2 * sum(hit) * 10000 + count(*)) // (2 * count(*)) AS acc_h
        FROM p GROUP BY city, state HAVING count(*) >= 3),
tot AS (SELECT count(*) AS k, sum(err_h) AS se, sum(acc_h) AS sa FROM acc),
top AS (SELECT * FROM acc ORDER BY err_h, city, state LIMIT 5)
SELECT 'system' AS section, 'all' AS item, 'cities' AS metric, count(DISTINCT (city, state))::VARCHAR AS value FROM current_weather
UNION ALL SELECT 'system', 'all', 'readings', count(*)::VARCHAR FROM current_weather
UNION ALL SELECT 'system', 'all', 'latest', strftime(max(recorded_at::TIMESTAMP), '%Y-%m-%d %H:%M:%S') FROM current_weather
UNION ALL SELECT 'regional', region, 'avg_temp', (sign(st) * ((2 * abs(st) + nt) // (2 * nt)) / 100)::DECIMAL(18,2)::VARCHAR FROM reg WHERE nt > 0
UNION ALL SELECT 'regional', region, 'min_temp', mn::DECIMAL(18,2)::VARCHAR FROM reg WHERE mn IS NOT NULL
UNION ALL SELECT 'regional', region, 'max_temp', mx::DECIMAL(18,2)::VARCHAR FROM reg WHERE mx IS NOT NULL
UNION ALL SELECT 'forecast', 'all', 'avg_temp_error', (((2 * se + k) // (2 * k)) / 100)::DECIMAL(18,2)::VARCHAR FROM tot WHERE k > 0
UNION ALL SELECT 'forecast', 'all', 'avg_condition_accuracy', (((2 * sa + k) // (2 * k)) / 100)::DECIMAL(18,2)::VARCHAR FROM tot WHERE k > 0
UNION ALL SELECT 'top_accurate', city || ', ' || state, 'temp_error', (err_h / 100)::DECIMAL(18,2)::VARCHAR FROM top
UNION ALL SELECT 'top_accurate', city || ', ' || state, 'accuracy', (acc_h / 100)::DECIMAL(18,2)::VARCHAR FROM top

-- Forecast error against persistence (the poll's own observation) per location over seven days.
WITH f AS (SELECT city, state, event_id, "current_time"::TIMESTAMP AS now_ts,
                  date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, temperature_f
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
cur AS (SELECT event_id, recorded_at::TIMESTAMP AS now_ts, avg(temperature_f::DOUBLE) AS persist
        FROM current_weather GROUP BY ALL),
fp AS (SELECT f.*, cur.persist FROM f JOIN cur USING (event_id, now_ts) WHERE cur.persist IS NOT NULL),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f FROM current_weather
      WHERE temperature_f IS NOT NULL),
p AS (SELECT fp.city, fp.state, abs(fp.temperature_f - o.temperature_f)::DOUBLE AS fe,
             abs(fp.persist - o.temperature_f::DOUBLE) AS pe
      FROM fp JOIN o ON fp.city = o.city AND fp.state = o.state AND fp.hr = o.hr)
SELECT city, state, count(*) AS pairs, avg(fe) AS forecast_mae, avg(pe) AS persistence_mae,
       1 - avg(fe) / nullif(avg(pe), 0) AS skill
FROM p GROUP BY city, state

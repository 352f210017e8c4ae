-- Exponential smoothing (alpha 0.3) of each location's 30-day temperatures, built row by row.
WITH RECURSIVE o AS (
  SELECT city, state, event_id, recorded_at::TIMESTAMP AS recorded_at, temperature_f,
         row_number() OVER (PARTITION BY city, state ORDER BY recorded_at, event_id, temperature_f) AS rn
  FROM current_weather
  WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY AND temperature_f IS NOT NULL),
s AS (SELECT city, state, event_id, recorded_at, temperature_f, rn, temperature_f::DOUBLE AS smoothed FROM o WHERE rn = 1
      UNION ALL
      SELECT o.city, o.state, o.event_id, o.recorded_at, o.temperature_f, o.rn, 0.3 * o.temperature_f::DOUBLE + 0.7 * s.smoothed
      FROM s JOIN o ON o.city = s.city AND o.state = s.state AND o.rn = s.rn + 1)
SELECT city, state, event_id, recorded_at, temperature_f, smoothed FROM s

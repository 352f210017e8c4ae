-- This calendar week against last week per location, rounded from integer hundredths.
WITH o AS (SELECT city, state, temperature_f, recorded_at::TIMESTAMP AS recorded_at FROM current_weather),
b AS (SELECT date_trunc('week', TIMESTAMP '{as_of}') AS this_start),
s AS (
  SELECT city, state,
         count(*) FILTER (WHERE recorded_at >= this_start) AS n_this_rows,
         count(*) FILTER (WHERE recorded_at < this_start) AS n_last_rows,
         sum(CAST(temperature_f * 100 AS HUGEINT)) FILTER (WHERE recorded_at >= this_start) AS s_this,
         count(temperature_f) FILTER (WHERE recorded_at >= this_start) AS n_this,
         sum(CAST(temperature_f * 100 AS HUGEINT)) FILTER (WHERE recorded_at < this_start) AS s_last,
         count(temperature_f) FILTER (WHERE recorded_at < this_start) AS n_last
  FROM o, b WHERE recorded_at >= this_start - INTERVAL 7 DAY GROUP BY city, state),
q AS (
  SELECT city, state, s_this, n_this, s_last, n_last,
         CASE WHEN n_this > 0 AND n_last > 0 THEN s_this * n_last - s_last * n_this END AS d_num,
         CASE WHEN n_this > 0 AND n_last > 0 THEN n_this * n_last END AS d_den
  FROM s WHERE n_this_rows > 0 AND n_last_rows > 0)
SELECT city, state,
  CASE WHEN n_this > 0 THEN sign(s_this) * ((2 * abs(s_this) + n_this) // (2 * n_this)) / 100.0 END AS current_week_avg,
  CASE WHEN n_last > 0 THEN sign(s_last) * ((2 * abs(s_last) + n_last) // (2 * n_last)) / 100.0 END AS last_week_avg,
  CASE WHEN d_den IS NOT NULL THEN sign(d_num) * ((2 * abs(d_num) + d_den) // (2 * d_den)) / 100.0 END AS temp_change,
  CASE WHEN d_den IS NOT NULL AND s_last <> 0 THEN
       sign(d_num * s_last) * ((2 * abs(d_num * 10000) + abs(s_last * n_this)) // (2 * abs(s_last * n_this))) / 100.0 END AS percent_change,
  CASE WHEN d_num > 0 THEN '🔥 Warming' WHEN d_num < 0 THEN '❄️ Cooling' ELSE '→ Stable' END AS trend
FROM q

-- Readings of 48 hours whose temperature moved faster than 2 degrees per hour since the previous reading.
WITH o AS (SELECT city, state, event_id, temperature_f, recorded_at::TIMESTAMP AS recorded_at FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 48 HOUR),
l AS (SELECT *, lag(temperature_f) OVER w AS pt, lag(recorded_at) OVER w AS pr FROM o
      WINDOW w AS (PARTITION BY city, state ORDER BY recorded_at, event_id, temperature_f NULLS FIRST)),
d AS (SELECT *, CAST((temperature_f - pt) * 100 AS HUGEINT) AS dh,
             CAST(epoch_us(recorded_at) - epoch_us(pr) AS HUGEINT) AS gap FROM l
      WHERE pt IS NOT NULL AND temperature_f IS NOT NULL)
SELECT city, state, recorded_at, temperature_f::DOUBLE AS current_temp, pt::DOUBLE AS previous_temp,
       sign(dh) * ((2 * abs(dh) * 3600000000 + gap) // (2 * gap)) / 100.0 AS temp_change_rate_per_hour
FROM d WHERE gap > 0 AND abs(dh) * 3600000000 > 200 * gap

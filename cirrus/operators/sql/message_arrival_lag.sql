-- Daily delay from the producer's fetch to arrival in the log, over cleanly decoded forecast messages.
WITH {forecast_messages},
l AS (SELECT "timestamp"::TIMESTAMP AS ts, (epoch_us("timestamp"::TIMESTAMP) - epoch_us(recorded_at)) / 1e6 AS lag FROM fc_decoded WHERE NOT bad)
SELECT date_trunc('day', ts) AS day, count(*) AS messages, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS late_messages
FROM l GROUP BY 1

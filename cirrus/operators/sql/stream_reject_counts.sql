-- Rejected messages per topic, stage, reason and hour of arrival.
WITH {observation_messages}, {forecast_messages},
r AS (SELECT topic, 'decode' AS stage, 'decode' AS reason, "timestamp" FROM obs_decoded WHERE bad
      UNION ALL SELECT topic, 'validate', reason, "timestamp" FROM obs_validated WHERE reason IS NOT NULL
      UNION ALL SELECT topic, 'decode', 'decode', "timestamp" FROM fc_decoded WHERE bad
      UNION ALL SELECT topic, 'validate', reason, "timestamp" FROM fc_validated WHERE reason IS NOT NULL)
SELECT topic, stage, reason, date_trunc('hour', "timestamp"::TIMESTAMP) AS hour, count(*) AS messages FROM r GROUP BY ALL

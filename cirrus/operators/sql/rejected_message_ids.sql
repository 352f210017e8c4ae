-- Rejected messages of the two event topics with stage and reason, without the message text.
WITH {observation_messages}, {forecast_messages}
SELECT topic, "partition", "offset", key, 'decode' AS stage, 'decode' AS reason FROM obs_decoded WHERE bad
UNION ALL SELECT topic, "partition", "offset", key, 'validate', reason FROM obs_validated WHERE reason IS NOT NULL
UNION ALL SELECT topic, "partition", "offset", key, 'decode', 'decode' FROM fc_decoded WHERE bad
UNION ALL SELECT topic, "partition", "offset", key, 'validate', reason FROM fc_validated WHERE reason IS NOT NULL

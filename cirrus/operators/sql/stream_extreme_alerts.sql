-- One alert per accepted observation message with extreme heat, cold, wind or rain.
WITH {observation_messages}
SELECT "partition", "offset", event_id, city, state, recorded_at, r_temperature_f AS temperature_f,
       CASE WHEN r_temperature_f > 100 THEN 'Extreme Heat' WHEN r_temperature_f < 0 THEN 'Extreme Cold'
            WHEN r_wind_speed_mph > 40 THEN 'High Winds' ELSE 'Heavy Rain' END AS event_type
FROM obs_validated
WHERE reason IS NULL AND (r_temperature_f > 100 OR r_temperature_f < 0 OR r_wind_speed_mph > 40 OR r_precipitation_inch > 1)

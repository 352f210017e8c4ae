-- Forecast messages: distinct copies, strict decoding, rounding and constraint checks.
fc_raw AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", TRY_CAST(value AS JSON) AS j FROM weather_messages WHERE topic = 'weather.forecast_comparison'),
fc_typed AS (SELECT
    *,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    json_type(j, '$."event_id"') AS "t_event_id",
    json_type(j, '$."city"') AS "t_city",
    json_type(j, '$."state"') AS "t_state",
    json_type(j, '$."current_time"') AS "t_current_time",
    json_type(j, '$."current_weather_code"') AS "t_current_weather_code",
    json_type(j, '$."current_summary"') AS "t_current_summary",
    json_type(j, '$."forecast_hour"') AS "t_forecast_hour",
    json_type(j, '$."forecast_weather_code"') AS "t_forecast_weather_code",
    json_type(j, '$."forecast_summary"') AS "t_forecast_summary",
    json_type(j, '$."temperature_f"') AS "t_temperature_f",
    json_type(j, '$."humidity"') AS "t_humidity",
    json_type(j, '$."pressure_hpa"') AS "t_pressure_hpa",
    json_type(j, '$."wind_speed_mph"') AS "t_wind_speed_mph",
    json_type(j, '$."precipitation_inch"') AS "t_precipitation_inch",
    json_type(j, '$."message"') AS "t_message",
    json_type(j, '$."recorded_at"') AS "t_recorded_at"
  FROM fc_raw),
fc_decoded AS (SELECT topic, "partition", "offset", key, value, "timestamp",
    ((NOT is_obj)
      OR (NOT (("t_event_id" IS NULL OR "t_event_id" = 'NULL') OR "t_event_id" = 'VARCHAR'))
      OR (NOT (("t_city" IS NULL OR "t_city" = 'NULL') OR "t_city" = 'VARCHAR'))
      OR (NOT (("t_state" IS NULL OR "t_state" = 'NULL') OR "t_state" = 'VARCHAR'))
      OR (NOT (("t_current_time" IS NULL OR "t_current_time" = 'NULL') OR ("t_current_time" = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') AND TRY_CAST(regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) IS NOT NULL)))
      OR (NOT (("t_current_weather_code" IS NULL OR "t_current_weather_code" = 'NULL') OR ("t_current_weather_code" IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$."current_weather_code"')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)))
      OR (NOT (("t_current_summary" IS NULL OR "t_current_summary" = 'NULL') OR "t_current_summary" = 'VARCHAR'))
      OR (NOT (("t_forecast_hour" IS NULL OR "t_forecast_hour" = 'NULL') OR ("t_forecast_hour" = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') AND TRY_CAST(regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) IS NOT NULL)))
      OR (NOT (("t_forecast_weather_code" IS NULL OR "t_forecast_weather_code" = 'NULL') OR ("t_forecast_weather_code" IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$."forecast_weather_code"')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)))
      OR (NOT (("t_forecast_summary" IS NULL OR "t_forecast_summary" = 'NULL') OR "t_forecast_summary" = 'VARCHAR'))
      OR (NOT (("t_temperature_f" IS NULL OR "t_temperature_f" = 'NULL') OR ("t_temperature_f" IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(json_extract(j, '$."temperature_f"')::DOUBLE))))
      OR (NOT (("t_humidity" IS NULL OR "t_humidity" = 'NULL') OR ("t_humidity" IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$."humidity"')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)))
      OR (NOT (("t_pressure_hpa" IS NULL OR "t_pressure_hpa" = 'NULL') OR ("t_pressure_hpa" IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(json_extract(j, '$."pressure_hpa"')::DOUBLE))))
      OR (NOT (("t_wind_speed_mph" IS NULL OR "t_wind_speed_mph" = 'NULL') OR ("t_wind_speed_mph" IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(json_extract(j, '$."wind_speed_mph"')::DOUBLE))))
      OR (NOT (("t_precipitation_inch" IS NULL OR "t_precipitation_inch" = 'NULL') OR ("t_precipitation_inch" IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(json_extract(j, '$."precipitation_inch"')::DOUBLE))))
      OR (NOT (("t_message" IS NULL OR "t_message" = 'NULL') OR "t_message" = 'VARCHAR'))
      OR (NOT (("t_recorded_at" IS NULL OR "t_recorded_at" = 'NULL') OR ("t_recorded_at" = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') AND TRY_CAST(regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) IS NOT NULL)))) AS bad,
    coalesce(CASE WHEN "t_event_id" = 'VARCHAR' THEN json_extract_string(j, '$."event_id"') END, '') AS "event_id",
    coalesce(CASE WHEN "t_city" = 'VARCHAR' THEN json_extract_string(j, '$."city"') END, '') AS "city",
    coalesce(CASE WHEN "t_state" = 'VARCHAR' THEN json_extract_string(j, '$."state"') END, '') AS "state",
    CASE WHEN ("t_current_time" = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') AND TRY_CAST(regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) IS NOT NULL) THEN TRY_CAST(regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."current_time"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) ELSE TIMESTAMP '0001-01-01 00:00:00' END AS "current_time",
    CASE WHEN "t_current_weather_code" IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY_CAST(json_extract(j, '$."current_weather_code"')::VARCHAR AS HUGEINT) AS INTEGER) ELSE 0 END AS "current_weather_code",
    coalesce(CASE WHEN "t_current_summary" = 'VARCHAR' THEN json_extract_string(j, '$."current_summary"') END, '') AS "current_summary",
    CASE WHEN ("t_forecast_hour" = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') AND TRY_CAST(regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) IS NOT NULL) THEN TRY_CAST(regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."forecast_hour"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) ELSE TIMESTAMP '0001-01-01 00:00:00' END AS "forecast_hour",
    CASE WHEN "t_forecast_weather_code" IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY_CAST(json_extract(j, '$."forecast_weather_code"')::VARCHAR AS HUGEINT) AS INTEGER) ELSE 0 END AS "forecast_weather_code",
    coalesce(CASE WHEN "t_forecast_summary" = 'VARCHAR' THEN json_extract_string(j, '$."forecast_summary"') END, '') AS "forecast_summary",
    CASE WHEN "t_temperature_f" IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$."temperature_f"')::DOUBLE ELSE 0.0 END AS "temperature_f",
    CASE WHEN "t_temperature_f" IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$."temperature_f"')::DOUBLE::VARCHAR ELSE '0.0' END AS "x_temperature_f",
    CASE WHEN "t_humidity" IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY_CAST(json_extract(j, '$."humidity"')::VARCHAR AS HUGEINT) AS INTEGER) ELSE 0 END AS "humidity",
    CASE WHEN "t_pressure_hpa" IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$."pressure_hpa"')::DOUBLE ELSE 0.0 END AS "pressure_hpa",
    CASE WHEN "t_pressure_hpa" IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$."pressure_hpa"')::DOUBLE::VARCHAR ELSE '0.0' END AS "x_pressure_hpa",
    CASE WHEN "t_wind_speed_mph" IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$."wind_speed_mph"')::DOUBLE ELSE 0.0 END AS "wind_speed_mph",
    CASE WHEN "t_wind_speed_mph" IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$."wind_speed_mph"')::DOUBLE::VARCHAR ELSE '0.0' END AS "x_wind_speed_mph",
    CASE WHEN "t_precipitation_inch" IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$."precipitation_inch"')::DOUBLE ELSE 0.0 END AS "precipitation_inch",
    CASE WHEN "t_precipitation_inch" IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$."precipitation_inch"')::DOUBLE::VARCHAR ELSE '0.0' END AS "x_precipitation_inch",
    coalesce(CASE WHEN "t_message" = 'VARCHAR' THEN json_extract_string(j, '$."message"') END, '') AS "message",
    CASE WHEN ("t_recorded_at" = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') AND TRY_CAST(regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) IS NOT NULL) THEN TRY_CAST(regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 1) || ' ' || regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 2) || left(regexp_extract(json_extract_string(j, '$."recorded_at"'), '^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$', 3), 7) AS TIMESTAMP) ELSE TIMESTAMP '0001-01-01 00:00:00' END AS "recorded_at"
  FROM fc_typed),
fc_rounded AS (SELECT *,
    CASE WHEN abs(round(TRY_CAST("x_temperature_f" AS DECIMAL(38,28)), 2)) < 1000 THEN round(TRY_CAST("x_temperature_f" AS DECIMAL(38,28)), 2)::DECIMAL(5,2) END AS "r_temperature_f",
    CASE WHEN abs(round(TRY_CAST("x_pressure_hpa" AS DECIMAL(38,28)), 2)) < 100000 THEN round(TRY_CAST("x_pressure_hpa" AS DECIMAL(38,28)), 2)::DECIMAL(7,2) END AS "r_pressure_hpa",
    CASE WHEN abs(round(TRY_CAST("x_wind_speed_mph" AS DECIMAL(38,28)), 2)) < 10000 THEN round(TRY_CAST("x_wind_speed_mph" AS DECIMAL(38,28)), 2)::DECIMAL(6,2) END AS "r_wind_speed_mph",
    CASE WHEN abs(round(TRY_CAST("x_precipitation_inch" AS DECIMAL(38,28)), 3)) < 1000 THEN round(TRY_CAST("x_precipitation_inch" AS DECIMAL(38,28)), 3)::DECIMAL(6,3) END AS "r_precipitation_inch"
  FROM fc_decoded WHERE NOT bad),
fc_validated AS (SELECT *,
    CASE WHEN humidity < 0 OR humidity > 100 THEN 'humidity'
         WHEN "r_temperature_f" IS NULL OR "r_pressure_hpa" IS NULL OR "r_wind_speed_mph" IS NULL OR "r_precipitation_inch" IS NULL THEN 'overflow'
         WHEN length("event_id") > 255 OR length("message") > 255 OR length("city") > 100 OR length("current_summary") > 100 OR length("forecast_summary") > 100 OR length("state") > 2 THEN 'length' END AS reason
  FROM fc_rounded)

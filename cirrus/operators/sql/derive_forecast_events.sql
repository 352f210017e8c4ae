-- The next-hour forecast event of each accepted response that has readable hourly times and two points per array.
WITH {weather_responses},
f AS (SELECT e.*,
        CASE WHEN regexp_matches(json_extract_string(js, '$.hourly.time[0]'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$')
             THEN TRY_STRPTIME(json_extract_string(js, '$.hourly.time[0]'), '%Y-%m-%dT%H:%M') END AS t0,
        CASE WHEN regexp_matches(json_extract_string(js, '$.hourly.time[1]'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$')
             THEN TRY_STRPTIME(json_extract_string(js, '$.hourly.time[1]'), '%Y-%m-%dT%H:%M') END AS t1,
        coalesce(json_extract(js, '$.hourly.weather_code[1]')::INTEGER, 0) AS fcode
      FROM resp_events e
      WHERE coalesce(json_array_length(js, '$.hourly.temperature_2m'), 0) >= 2
        AND coalesce(json_array_length(js, '$.hourly.relative_humidity_2m'), 0) >= 2
        AND coalesce(json_array_length(js, '$.hourly.surface_pressure'), 0) >= 2
        AND coalesce(json_array_length(js, '$.hourly.wind_speed_10m'), 0) >= 2
        AND coalesce(json_array_length(js, '$.hourly.precipitation'), 0) >= 2
        AND coalesce(json_array_length(js, '$.hourly.weather_code'), 0) >= 2)
SELECT event_id, city, state, recorded_at AS "current_time", weather_code AS current_weather_code,
       coalesce(lc.label, 'Unknown') AS current_summary, t1 AS forecast_hour, fcode AS forecast_weather_code,
       coalesce(lf.label, 'Unknown') AS forecast_summary,
       coalesce(json_extract(js, '$.hourly.temperature_2m[1]')::DOUBLE, 0) AS temperature_f,
       coalesce(json_extract(js, '$.hourly.relative_humidity_2m[1]')::INTEGER, 0) AS humidity,
       coalesce(json_extract(js, '$.hourly.surface_pressure[1]')::DOUBLE, 0) AS pressure_hpa,
       coalesce(json_extract(js, '$.hourly.wind_speed_10m[1]')::DOUBLE, 0) AS wind_speed_mph,
       coalesce(json_extract(js, '$.hourly.precipitation[1]')::DOUBLE, 0) AS precipitation_inch,
       CASE WHEN weather_code = fcode THEN 'Expect conditions to continue'
            ELSE 'Expect weather to change - ' || coalesce(lc.label, 'Unknown') || ' to ' || coalesce(lf.label, 'Unknown') END AS message,
       fetched_at AS recorded_at
FROM f LEFT JOIN labels lc ON f.weather_code = lc.code LEFT JOIN labels lf ON f.fcode = lf.code
WHERE t0 IS NOT NULL AND t1 IS NOT NULL

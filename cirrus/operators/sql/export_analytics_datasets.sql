-- Row counts of the seven exported analyses at one as_of.
SELECT 'hourly_trends' AS dataset, count(*) AS rows, 'ok' AS status FROM ({query:hourly_trends})
UNION ALL SELECT 'weekly_comparison', count(*), 'ok' FROM ({query:weekly_comparison})
UNION ALL SELECT 'weather_patterns', count(*), 'ok' FROM ({query:condition_distribution})
UNION ALL SELECT 'extreme_events', count(*), 'ok' FROM ({query:extreme_events})
UNION ALL SELECT 'forecast_accuracy', count(*), 'ok' FROM ({query:forecast_accuracy_min3_pairs})
UNION ALL SELECT 'regional_stats', count(*), 'ok' FROM ({query:regional_summary})
UNION ALL SELECT 'temperature_change_rates', count(*), 'ok' FROM ({query:temperature_change_rates_inclusive})

-- Row counts of the five report datasets and whether each was written.
WITH c AS (
  SELECT 'hourly_trends' AS dataset, count(*) AS rows FROM ({query:hourly_trends})
  UNION ALL SELECT 'weekly_comparison', count(*) FROM ({query:weekly_comparison})
  UNION ALL SELECT 'regional_stats', count(*) FROM ({query:regional_summary})
  UNION ALL SELECT 'forecast_accuracy', count(*) FROM ({query:forecast_accuracy_min3_pairs})
  UNION ALL SELECT 'weather_patterns', count(*) FROM ({query:condition_distribution}))
SELECT dataset, rows, rows > 0 AS written FROM c

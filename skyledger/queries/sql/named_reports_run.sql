-- Uses: temperature_trend, precipitation_monthly, calendar_heatmap, city_comparison, weather_frequency
-- Uses: temperature_anomalies, hourly_detail, extreme_events, wind_distribution, full_export
SELECT 'temperature_trend' AS report, count(*) AS row_count FROM temperature_trend
UNION ALL SELECT 'precipitation_monthly', count(*) FROM precipitation_monthly
UNION ALL SELECT 'calendar_heatmap', count(*) FROM calendar_heatmap
UNION ALL SELECT 'city_comparison', count(*) FROM city_comparison
UNION ALL SELECT 'weather_frequency', count(*) FROM weather_frequency
UNION ALL SELECT 'temperature_anomalies', count(*) FROM temperature_anomalies
UNION ALL SELECT 'hourly_detail', count(*) FROM hourly_detail
UNION ALL SELECT 'extreme_events', count(*) FROM extreme_events
UNION ALL SELECT 'wind_distribution', count(*) FROM wind_distribution
UNION ALL SELECT 'full_export', count(*) FROM full_export

-- Uses: overview_kpis, temperature_series, weather_share, precip_per_city, avg_temp_per_city, wind_share
-- Uses: top_days_table, calendar_month, month_kpis, calendar_grid, day_insights, activity_scores
SELECT 'overview_kpis' AS dataset, count(*) AS row_count FROM overview_kpis
UNION ALL SELECT 'temperature_series', count(*) FROM temperature_series
UNION ALL SELECT 'weather_share', count(*) FROM weather_share
UNION ALL SELECT 'precip_per_city', count(*) FROM precip_per_city
UNION ALL SELECT 'avg_temp_per_city', count(*) FROM avg_temp_per_city
UNION ALL SELECT 'wind_share', count(*) FROM wind_share
UNION ALL SELECT 'top_days_table', count(*) FROM top_days_table
UNION ALL SELECT 'calendar_month', count(*) FROM calendar_month
UNION ALL SELECT 'month_kpis', count(*) FROM month_kpis
UNION ALL SELECT 'calendar_grid', count(*) FROM calendar_grid
UNION ALL SELECT 'day_insights', count(*) FROM day_insights
UNION ALL SELECT 'activity_scores', count(*) FROM activity_scores

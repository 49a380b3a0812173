-- Uses: file_readings AS readings, hourly_enriched, temp_rolling_avg, temp_day_anomaly
SELECT hourly_enriched.*, temp_rolling_avg_24h, temp_anomaly
FROM hourly_enriched
JOIN temp_rolling_avg USING (city, ts)
JOIN temp_day_anomaly USING (city, ts)

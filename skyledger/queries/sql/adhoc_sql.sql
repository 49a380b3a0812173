-- Uses: hourly_enriched, daily_summary
SELECT city, weather_category, count(*) AS hours, count(DISTINCT date) AS wet_days,
       avg(temperature_c) AS mean_temp
FROM hourly_enriched
SEMI JOIN (FROM daily_summary WHERE date >= '2024-01-01' AND total_precipitation > 10) USING (city, date)
GROUP BY ALL

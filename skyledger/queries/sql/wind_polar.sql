-- Uses: station_hours
SELECT city, wind_category, count(*) AS hours_count,
       round((sum(wind_speed_kmh::DECIMAL(18, 9)) * 10)::DOUBLE / count(wind_speed_kmh)) / 10 AS avg_wind
FROM station_hours
WHERE wind_speed_kmh IS NOT NULL
GROUP BY ALL

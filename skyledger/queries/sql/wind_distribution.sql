-- Uses: hourly_enriched
SELECT city, season, wind_category, count(*) AS hours_count,
       round((sum(wind_speed_kmh::DECIMAL(18, 9)) * 10)::DOUBLE / count(wind_speed_kmh)) / 10 AS avg_wind_speed,
       round(max(wind_speed_kmh)::DECIMAL(18, 9), 1)::DOUBLE AS max_wind_speed
FROM hourly_enriched
WHERE year >= 2023 AND wind_speed_kmh IS NOT NULL
GROUP BY ALL

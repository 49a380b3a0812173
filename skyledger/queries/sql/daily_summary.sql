-- Uses: hourly_enriched
SELECT city, date, year, month, season,
       round_even((sum(temperature_c::DECIMAL(18, 9)) * 100)::DOUBLE / count(temperature_c), 0) / 100
           AS avg_temp,
       round_even((min(temperature_c)::DECIMAL(18, 9) * 100)::DOUBLE, 0) / 100 AS min_temp,
       round_even((max(temperature_c)::DECIMAL(18, 9) * 100)::DOUBLE, 0) / 100 AS max_temp,
       round_even((coalesce(sum(precipitation_mm::DECIMAL(18, 9)), 0) * 100)::DOUBLE, 0) / 100 AS total_precipitation,
       round_even((sum(humidity_pct::DECIMAL(18, 9)) * 100)::DOUBLE / count(humidity_pct), 0) / 100
           AS avg_humidity,
       round_even((sum(wind_speed_kmh::DECIMAL(18, 9)) * 100)::DOUBLE / count(wind_speed_kmh), 0) / 100
           AS avg_wind_speed,
       round_even((max(wind_speed_kmh)::DECIMAL(18, 9) * 100)::DOUBLE, 0) / 100 AS max_wind_speed,
       round_even((sum(cloud_cover_pct::DECIMAL(18, 9)) * 100)::DOUBLE / count(cloud_cover_pct), 0) / 100
           AS avg_cloud_cover,
       count(*) FILTER (is_extreme_event) AS extreme_hours,
       first(weather_description ORDER BY occurrences DESC, weather_description) AS dominant_weather
FROM (SELECT *, count(*) OVER (PARTITION BY city, date, weather_description) AS occurrences FROM hourly_enriched)
GROUP BY city, date, year, month, season

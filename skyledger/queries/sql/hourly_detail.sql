-- Uses: hours_in_tenths
SELECT ts, city, temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh, humidity_pct, pressure_hpa,
       cloud_cover_pct, weather_description, weather_category, wind_category, is_extreme_event
FROM hours_in_tenths
WHERE city = 'velmora' AND date BETWEEN '2024-01-01' AND '2024-10-31'
ORDER BY ts
LIMIT 10000

-- Uses: hourly_enriched
SELECT city, ts, coalesce(display, city) AS display, date, hour, season, temperature_c, feels_like_c,
       precipitation_mm, wind_speed_kmh, humidity_pct, pressure_hpa, cloud_cover_pct, wind_category,
       weather_description, weather_category, is_extreme_event
FROM hourly_enriched LEFT JOIN stations USING (city)
WHERE date BETWEEN '2024-08-03' AND '2024-10-31'

-- Uses: daily_summary
SELECT city, ts, hour, temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh, humidity_pct,
       weather_description, weather_category, avg_temp, total_precipitation, max_wind_speed, avg_humidity,
       dominant_weather, avg(feels_like_c) OVER (PARTITION BY city) AS feels_like_avg,
       CASE WHEN avg_temp < 0 THEN 1 WHEN avg_temp < 10 THEN 2 WHEN avg_temp < 20 THEN 3
            WHEN avg_temp < 28 THEN 4 WHEN avg_temp >= 28 THEN 5 END AS day_band
FROM hourly_enriched JOIN daily_summary USING (city, date) JOIN stations USING (city)
WHERE date = (SELECT max(ts::DATE) FROM readings)

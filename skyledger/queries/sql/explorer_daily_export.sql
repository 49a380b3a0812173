-- Uses: daily_summary
SELECT city, date, coalesce(display, city) AS display, season, avg_temp, min_temp, max_temp, total_precipitation,
       avg_humidity, avg_wind_speed, max_wind_speed, avg_cloud_cover, extreme_hours, dominant_weather
FROM daily_summary LEFT JOIN stations USING (city)
WHERE date BETWEEN '2022-10-01' AND '2024-10-31' AND season = 'Autumn'

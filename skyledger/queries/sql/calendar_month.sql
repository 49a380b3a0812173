-- Uses: daily_summary
SELECT city, date, year, month, avg_temp, min_temp, max_temp,
       (SELECT round((sum(feels_like_c::DECIMAL(18, 9)) * 10)::DOUBLE / count(feels_like_c)) / 10
        FROM hourly_enriched h WHERE h.city = d.city AND h.date = d.date) AS feels_like,
       total_precipitation, avg_humidity, avg_wind_speed, max_wind_speed, dominant_weather, extreme_hours
FROM daily_summary d

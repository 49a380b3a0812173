-- Uses: daily_summary
SELECT city, date, year, month, day(date)::INT AS day, dayofweek(date)::INT AS day_of_week_num,
       round(avg_temp::DECIMAL(18, 9), 1)::DOUBLE AS avg_temperature, dominant_weather,
       round(total_precipitation::DECIMAL(18, 9), 1)::DOUBLE AS precipitation_mm
FROM daily_summary
WHERE year = 2024

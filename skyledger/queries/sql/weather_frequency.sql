-- Uses: daily_summary
SELECT city, dominant_weather AS weather_type, count(*) AS days_count,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY city)) / 10 AS percentage
FROM daily_summary
WHERE year = 2024
GROUP BY city, dominant_weather

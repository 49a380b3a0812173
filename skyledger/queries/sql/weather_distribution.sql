-- Uses: station_days
SELECT city, dominant_weather AS weather, count(*) AS days,
       (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, dominant_weather))::INT AS position
FROM station_days
GROUP BY city, dominant_weather

-- Uses: checked_readings
WITH extreme AS (
    SELECT *, (ts >= lag(ts) OVER (PARTITION BY city ORDER BY ts) + INTERVAL 3 HOUR) IS TRUE AS begins
    FROM checked_readings
    WHERE temperature_c > 35 OR temperature_c < -15 OR precipitation_mm > 20 OR wind_speed_kmh > 80
)
SELECT city, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT ts) AS moments,
       min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
       max(precipitation_mm) AS max_precipitation, max(wind_speed_kmh) AS max_wind
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY city ORDER BY ts) AS episode FROM extreme)
GROUP BY city, episode

-- Uses: checked_readings
WITH versions AS (
    SELECT DISTINCT city, ts, reading_id, temperature_c,
           [temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh,
            humidity_pct, pressure_hpa, cloud_cover_pct, weather_code] AS content
    FROM checked_readings
)
SELECT city, ts, kept.reading_id AS kept_id, count(*) AS versions,
       count(*) FILTER (v.content IS DISTINCT FROM kept.content) AS conflicting,
       max(v.temperature_c) - min(v.temperature_c) AS temp_spread,
       count(kept.temperature_c) = 0 AND count(v.temperature_c) > 0 AS lost_temperature
FROM versions v
JOIN (FROM versions QUALIFY reading_id = min(reading_id) OVER (PARTITION BY city, ts)) kept USING (city, ts)
GROUP BY city, ts, kept_id
HAVING conflicting > 0

-- Uses: kept_readings
SELECT city, ts, ts::DATE AS date, hour(ts)::INT AS hour, year(ts)::INT AS year, month(ts)::INT AS month,
       dayname(ts) AS day_of_week,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(ts) % 12 // 3 + 1] AS season,
       hour(ts) BETWEEN 6 AND 19 AS is_daytime,
       coalesce(country, 'Romania') AS country,
       coalesce(nullif(latitude, 0), lat) AS latitude,
       coalesce(nullif(longitude, 0), lon) AS longitude,
       temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh,
       humidity_pct, pressure_hpa, cloud_cover_pct, weather_code,
       coalesce(description, 'Unknown') AS weather_description,
       coalesce(category, 'Unknown') AS weather_category,
       CASE WHEN wind_speed_kmh >= 60 THEN 'Storm' WHEN wind_speed_kmh >= 40 THEN 'Strong'
            WHEN wind_speed_kmh >= 20 THEN 'Moderate' WHEN wind_speed_kmh >= 1 THEN 'Light'
            WHEN wind_speed_kmh >= 0 THEN 'Calm' END AS wind_category,
       (temperature_c > 35 OR temperature_c < -15 OR precipitation_mm > 20 OR wind_speed_kmh > 80) IS TRUE
           AS is_extreme_event
FROM kept_readings
LEFT JOIN stations USING (city)
LEFT JOIN weather_codes ON code = weather_code

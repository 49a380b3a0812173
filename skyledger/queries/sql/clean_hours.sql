-- Uses: kept_readings
SELECT city, ts, reading_id, temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh,
       humidity_pct, pressure_hpa, cloud_cover_pct, weather_code
FROM kept_readings

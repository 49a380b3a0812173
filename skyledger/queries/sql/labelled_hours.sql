-- Each city's first 50,000 hours of 2024 with readable labels.
-- Uses: hours_in_tenths
SELECT date, h.hour || ':00' AS hour, city, season, day_of_week, if(is_daytime, 'Day', 'Night') AS time_of_day,
       temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh, wind_category, humidity_pct, pressure_hpa,
       cloud_cover_pct, weather_description, weather_category, if(is_extreme_event, 'Yes', 'No') AS extreme_event
FROM hours_in_tenths h
WHERE year = 2024
QUALIFY row_number() OVER (PARTITION BY city ORDER BY date, h.hour || ':00', ts) <= 50000

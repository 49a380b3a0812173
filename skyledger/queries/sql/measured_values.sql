-- Every value of the clean hours that is not null, as a row of its own.
-- Uses: kept_readings
SELECT city, ts, measure, value
FROM kept_readings UNPIVOT (value FOR measure IN (
    temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh, humidity_pct, pressure_hpa, cloud_cover_pct
))

WITH limits(measure, low, high) AS (VALUES
    ('temperature_c', -50, 55), ('feels_like_c', -60, 65), ('precipitation_mm', 0, 500),
    ('wind_speed_kmh', 0, 300), ('humidity_pct', 0, 100), ('pressure_hpa', 870, 1084), ('cloud_cover_pct', 0, 100)
), numbers AS (
    UNPIVOT readings
    ON temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh, humidity_pct, pressure_hpa, cloud_cover_pct
    INTO NAME measure VALUE number
)
SELECT measure, (SELECT count(*) FROM readings) - count(number) AS missing,
       count(*) FILTER (number < low) AS too_low, count(*) FILTER (number > high) AS too_high,
       too_low + too_high AS nulled, count(number) - nulled AS in_range
FROM limits LEFT JOIN (FROM numbers WHERE NOT isnan(number)) USING (measure)
GROUP BY measure

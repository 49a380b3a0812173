-- Every delivered reading, with NaN and out-of-range measures made null.
SELECT * REPLACE (
    CASE WHEN temperature_c BETWEEN -50 AND 55 THEN temperature_c END AS temperature_c,
    CASE WHEN feels_like_c BETWEEN -60 AND 65 THEN feels_like_c END AS feels_like_c,
    CASE WHEN precipitation_mm BETWEEN 0 AND 500 THEN precipitation_mm END AS precipitation_mm,
    CASE WHEN wind_speed_kmh BETWEEN 0 AND 300 THEN wind_speed_kmh END AS wind_speed_kmh,
    CASE WHEN humidity_pct BETWEEN 0 AND 100 THEN humidity_pct END AS humidity_pct,
    CASE WHEN pressure_hpa BETWEEN 870 AND 1084 THEN pressure_hpa END AS pressure_hpa,
    CASE WHEN cloud_cover_pct BETWEEN 0 AND 100 THEN cloud_cover_pct END AS cloud_cover_pct
)
FROM readings

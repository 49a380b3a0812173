-- The hourly fact with five measures rounded to one decimal.
-- Uses: hourly_enriched
SELECT * REPLACE (
    round(temperature_c::DECIMAL(18, 9), 1)::DOUBLE AS temperature_c,
    round(feels_like_c::DECIMAL(18, 9), 1)::DOUBLE AS feels_like_c,
    round(precipitation_mm::DECIMAL(18, 9), 1)::DOUBLE AS precipitation_mm,
    round(wind_speed_kmh::DECIMAL(18, 9), 1)::DOUBLE AS wind_speed_kmh,
    round(pressure_hpa::DECIMAL(18, 9), 1)::DOUBLE AS pressure_hpa
)
FROM hourly_enriched

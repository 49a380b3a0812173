-- Uses: kept_readings, hourly_enriched
SELECT city, ts, reading_id, h.temperature_c, h.precipitation_mm, h.wind_speed_kmh,
       weather_description, wind_category, is_extreme_event
FROM hourly_enriched h JOIN kept_readings USING (city, ts)
QUALIFY ts = max(ts) OVER (PARTITION BY city)

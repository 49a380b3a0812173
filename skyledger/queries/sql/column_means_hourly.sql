-- Uses: station_hours
SELECT unnest([
    {measure: 'temperature_c', mean: avg(temperature_c), value_count: count(temperature_c)},
    {measure: 'feels_like_c', mean: avg(feels_like_c), value_count: count(feels_like_c)},
    {measure: 'precipitation_mm', mean: avg(precipitation_mm), value_count: count(precipitation_mm)},
    {measure: 'wind_speed_kmh', mean: avg(wind_speed_kmh), value_count: count(wind_speed_kmh)},
    {measure: 'humidity_pct', mean: avg(humidity_pct), value_count: count(humidity_pct)},
    {measure: 'pressure_hpa', mean: avg(pressure_hpa), value_count: count(pressure_hpa)},
    {measure: 'cloud_cover_pct', mean: avg(cloud_cover_pct), value_count: count(cloud_cover_pct)},
    {measure: 'is_extreme_event', mean: avg(is_extreme_event), value_count: count(is_extreme_event)}
], recursive := true)
FROM (SELECT * REPLACE (if(is_extreme_event, 100, 0) AS is_extreme_event) FROM station_hours)
WHERE date >= '2024-08-03'

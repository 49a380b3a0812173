-- Uses: station_hours
SELECT wind_category, list_position(['Calm', 'Light', 'Moderate', 'Strong', 'Storm'], wind_category) AS intensity,
       count(*) AS hours, (sum(count(*)) OVER ())::BIGINT AS total_hours
FROM station_hours
WHERE wind_speed_kmh IS NOT NULL
GROUP BY wind_category

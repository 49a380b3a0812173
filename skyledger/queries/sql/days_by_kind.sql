-- Each day as a hot, a cold and a rainy one; a higher severity is more extreme.
-- Uses: daily_summary
SELECT city, date, dominant_weather, unnest(['hot', 'cold', 'rain']) AS kind,
       unnest([max_temp, min_temp, total_precipitation]) AS number,
       unnest([max_temp, -min_temp, total_precipitation]) AS severity, unnest(['°C', '°C', 'mm']) AS unit
FROM daily_summary

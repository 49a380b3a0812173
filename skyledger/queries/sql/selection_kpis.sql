-- Uses: selection_cities, daily_summary
WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY selection_id, date >= period_start, dominant_weather) AS occurrences
    FROM selection_cities JOIN daily_summary USING (city)
    WHERE period_start <= period_end
      AND date BETWEEN period_start - (period_end - period_start + 1)::INT AND period_end
), sides AS (
    SELECT selection_id, date >= period_start AS is_current, avg(avg_temp) AS avg_temp,
           sum(total_precipitation::DECIMAL(18, 9)) AS rain, avg(avg_wind_speed) AS avg_wind,
           avg(avg_humidity) AS avg_humidity, count(*) FILTER (extreme_hours > 0) AS extreme_days,
           first(dominant_weather ORDER BY occurrences DESC, dominant_weather) AS weather
    FROM chosen
    GROUP BY selection_id, is_current
), felt AS (
    SELECT selection_id, avg(feels_like_c) AS avg_feels_like
    FROM selection_cities JOIN hourly_enriched USING (city)
    WHERE date BETWEEN period_start AND period_end
    GROUP BY selection_id
)
SELECT selection_id, c.avg_temp, avg_feels_like, c.rain::DOUBLE AS total_precip, c.avg_wind, c.avg_humidity,
       c.extreme_days, coalesce(c.weather, '-') AS dominant_weather, c.avg_temp - p.avg_temp AS temp_delta,
       (c.rain - p.rain)::DOUBLE AS precip_delta, c.extreme_days - p.extreme_days AS extreme_delta
FROM selections
LEFT JOIN (FROM sides WHERE is_current) c USING (selection_id)
LEFT JOIN (FROM sides WHERE NOT is_current) p USING (selection_id)
LEFT JOIN felt USING (selection_id)

-- Uses: pooled_readings AS readings, measured_values
SELECT city, measure, min(ts) AS start_ts, max(ts) AS end_ts, min(value) AS value, count(*) AS value_count
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city, measure ORDER BY ts) AS run
    FROM (
        SELECT *, (value = lag(value) OVER timeline AND ts <= lag(ts) OVER timeline + INTERVAL 2 HOUR) IS NOT TRUE
                  AS starts
        FROM measured_values
        WINDOW timeline AS (PARTITION BY city, measure ORDER BY ts)
    )
)
WHERE NOT (value = 0 AND measure IN ('precipitation_mm', 'wind_speed_kmh', 'cloud_cover_pct'))
  AND NOT (value = 100 AND measure IN ('humidity_pct', 'cloud_cover_pct'))
GROUP BY city, measure, run
HAVING max(ts) >= min(ts) + INTERVAL 6 HOUR

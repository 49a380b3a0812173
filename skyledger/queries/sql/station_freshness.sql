-- Uses: pooled_readings AS readings, measured_values
SELECT city, last_ts, last_value_ts, newest_date,
       (newest_date - last_ts::DATE)::INT AS lag_days, (newest_date - last_value_ts::DATE)::INT AS value_lag_days,
       future_rows,
       CASE WHEN last_ts IS NULL THEN 'never' WHEN lag_days > 1 THEN 'silent'
            WHEN value_lag_days IS NULL OR value_lag_days > 1 THEN 'no_values' ELSE 'fresh' END AS status
FROM (
    SELECT *, max(last_ts::DATE) OVER () AS newest_date
    FROM (
        SELECT city,
               (SELECT max(ts) FROM kept_readings WHERE city = s.city AND ts::DATE <= '2024-11-22') AS last_ts,
               (SELECT max(ts) FROM measured_values WHERE city = s.city AND ts::DATE <= '2024-11-22') AS last_value_ts,
               (SELECT count(*) FROM kept_readings WHERE city = s.city AND ts::DATE > '2024-11-22') AS future_rows
        FROM stations s
    )
)

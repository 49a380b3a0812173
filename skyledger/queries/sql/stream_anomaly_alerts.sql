-- Uses: checked_readings, kept_readings
WITH norms AS (
    SELECT city, strftime(ts, '%m %H') AS slot,
           (round((sum(temperature_c::DECIMAL(18, 9)) * 100)::DOUBLE / count(temperature_c)) / 100)::DECIMAL(18, 9) AS mean
    FROM kept_readings
    WHERE year(ts) < 2024
    GROUP BY ALL
)
SELECT DISTINCT reading_id, r.city, ts, temperature_c, mean::DOUBLE AS norm,
       (temperature_c::DECIMAL(18, 9) - mean)::DOUBLE AS anomaly
FROM checked_readings r JOIN norms ON norms.city = r.city AND slot = strftime(ts, '%m %H')
WHERE year(ts) >= 2024 AND abs(anomaly) >= 10

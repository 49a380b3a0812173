-- Uses: checked_readings
SELECT city, ts, temperature_c,
       round_even(((t * count(t) OVER same_day - sum(t) OVER same_day) * 100)::DOUBLE
                  / count(t) OVER same_day, 0) / 100 AS temp_anomaly
FROM (SELECT *, temperature_c::DECIMAL(18, 9) AS t FROM checked_readings)
WINDOW same_day AS (PARTITION BY city, ts::DATE)
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY reading_id) = 1

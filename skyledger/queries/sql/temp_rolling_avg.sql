-- Uses: checked_readings
SELECT city, ts, temperature_c,
       round_even((sum(temperature_c::DECIMAL(18, 9)) OVER recent * 100)::DOUBLE
                  / count(temperature_c) OVER recent, 0) / 100 AS temp_rolling_avg_24h
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY ts, reading_id) AS n FROM checked_readings)
WINDOW recent AS (PARTITION BY city ORDER BY n ROWS 23 PRECEDING)
QUALIFY n = min(n) OVER (PARTITION BY city, ts)

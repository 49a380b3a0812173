-- Uses: temp_rolling_avg, merged_readings
WITH numbered AS (
    SELECT city, ts, outcome, row_number() OVER (PARTITION BY city ORDER BY ts, reading_id) AS n,
           CASE WHEN temperature_c BETWEEN -50 AND 55 THEN temperature_c::DECIMAL(18, 9) END AS t
    FROM merged_readings
), rebuilt AS (
    SELECT city, ts, round_even((sum(t) OVER recent * 100)::DOUBLE / count(t) OVER recent, 0) / 100 AS new_avg
    FROM numbered
    WINDOW recent AS (PARTITION BY city ORDER BY n ROWS 23 PRECEDING)
    QUALIFY n = min(n) OVER (PARTITION BY city, ts) AND outcome = 'kept'
)
SELECT city, ts, temp_rolling_avg_24h AS old_avg, new_avg
FROM temp_rolling_avg JOIN rebuilt USING (city, ts)
WHERE old_avg IS DISTINCT FROM new_avg

-- Uses: station_days
WITH means AS (
    SELECT city, date >= '2024-10-02' AS is_current,
           (round((sum(avg_temp::DECIMAL(18, 9)) * 100)::DOUBLE / count(avg_temp)) / 100)::DECIMAL(18, 2) AS mean
    FROM station_days
    WHERE date >= '2024-09-02'
    GROUP BY ALL
), sides AS (
    SELECT city, max(mean) FILTER (is_current) AS now, max(mean) FILTER (NOT is_current) AS earlier
    FROM stations LEFT JOIN means USING (city)
    GROUP BY city
)
SELECT city, now::DOUBLE AS current_temp, earlier::DOUBLE AS previous_temp, (now - earlier)::DOUBLE AS delta,
       CASE WHEN abs(now - earlier) >= 0.1 THEN printf('%+.1f °C', round(now - earlier, 1)::DOUBLE) END
           AS delta_text
FROM sides

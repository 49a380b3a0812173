-- Uses: station_days
SELECT *, row_number() OVER (ORDER BY coalesce(avg_temp, 0) DESC, city) AS position
FROM (
    SELECT city, display, round((sum(avg_temp::DECIMAL(18, 9)) * 100)::DOUBLE / count(avg_temp)) / 100 AS avg_temp
    FROM station_days
    GROUP BY city, display
)

-- Uses: station_days
SELECT city, display, round(sum(total_precipitation::DECIMAL(18, 9)), 1)::DOUBLE AS total_mm,
       count(*) FILTER (total_precipitation > 0) AS rainy_days,
       row_number() OVER (ORDER BY total_mm DESC, city) AS position
FROM station_days
GROUP BY city, display

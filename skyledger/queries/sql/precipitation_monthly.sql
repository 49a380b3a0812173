-- Uses: daily_summary
SELECT city, year, month,
       round(sum(total_precipitation::DECIMAL(18, 9)), 1)::DOUBLE AS monthly_precipitation_mm,
       count(*) FILTER (total_precipitation > 0) AS rainy_days,
       round((sum(total_precipitation::DECIMAL(18, 9)) * 100)::DOUBLE / count(total_precipitation)) / 100 AS avg_daily_precipitation
FROM daily_summary
WHERE year >= 2022
GROUP BY ALL

-- Uses: daily_summary
SELECT city, date,
       round(avg_temp::DECIMAL(18, 9), 1)::DOUBLE AS avg_temperature,
       round(min_temp::DECIMAL(18, 9), 1)::DOUBLE AS min_temperature,
       round(max_temp::DECIMAL(18, 9), 1)::DOUBLE AS max_temperature
FROM daily_summary
WHERE date >= '2024-08-03'

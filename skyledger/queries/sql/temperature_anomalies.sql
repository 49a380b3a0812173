-- Uses: daily_summary
WITH norms AS (
    SELECT city, strftime(date, '%m-%d') AS calendar_day,
           (round((sum(avg_temp::DECIMAL(18, 9)) * 100)::DOUBLE / count(avg_temp)) / 100)::DECIMAL(18, 9) AS norm
    FROM daily_summary
    WHERE year < 2024
    GROUP BY ALL
)
SELECT d.city, date, round(avg_temp::DECIMAL(18, 9), 1)::DOUBLE AS current_temp,
       round(norm, 1)::DOUBLE AS historical_avg, round(avg_temp::DECIMAL(18, 9) - norm, 1)::DOUBLE AS anomaly
FROM daily_summary d JOIN norms ON norms.city = d.city AND calendar_day = strftime(date, '%m-%d')
WHERE year = 2024

-- Uses: daily_summary
SELECT city, year, month, count(avg_temp) AS days,
       sum(CASE WHEN avg_temp < 18 THEN 18 - avg_temp WHEN avg_temp >= 18 THEN 0 END) AS heating_degree_days,
       sum(CASE WHEN avg_temp > 18 THEN avg_temp - 18 WHEN avg_temp <= 18 THEN 0 END) AS cooling_degree_days
FROM daily_summary
GROUP BY city, year, month

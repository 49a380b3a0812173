-- Uses: daily_summary
SELECT city, year, month,
       max(max_temp) AS hottest_temp,
       first(date ORDER BY max_temp DESC, date) FILTER (max_temp IS NOT NULL) AS hottest_date,
       min(min_temp) AS coldest_temp,
       first(date ORDER BY min_temp, date) FILTER (min_temp IS NOT NULL) AS coldest_date,
       max(total_precipitation) AS rainiest_mm,
       first(date ORDER BY total_precipitation DESC, date) AS rainiest_date,
       max(max_wind_speed) AS windiest_kmh,
       first(date ORDER BY max_wind_speed DESC, date) FILTER (max_wind_speed IS NOT NULL) AS windiest_date,
       sum(total_precipitation::DECIMAL(18, 9))::DOUBLE AS total_rain, avg(avg_humidity) AS avg_humidity,
       count(*) FILTER (extreme_hours > 0) AS extreme_days, count(*) AS days_with_data
FROM daily_summary
GROUP BY city, year, month

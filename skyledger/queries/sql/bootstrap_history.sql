-- Uses: files_after_landing AS raw_files, file_readings AS readings, hourly_enriched
SELECT city, min(date) AS first_date, max(date) AS last_date, count(*) AS hourly_rows,
       count(DISTINCT date) AS daily_rows, avg(temperature_c) AS mean_temp
FROM hourly_enriched
GROUP BY city

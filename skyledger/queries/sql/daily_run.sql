-- Uses: files_of_one_day AS raw_files, validate_landed_files, file_readings AS readings, daily_summary
SELECT v.city, if(passed, 'SUCCEEDED', 'FAILED') AS run_status, errors <> 'file not found' AS landed,
       valid, records, (SELECT count(*) FROM hourly_enriched h WHERE passed AND h.city = v.city) AS hourly_rows,
       avg_temp, dominant_weather
FROM (SELECT *, bool_or(valid) OVER () AS passed FROM validate_landed_files WHERE date = '2024-11-01') v
LEFT JOIN daily_summary d ON passed AND d.city = v.city AND d.date = v.date

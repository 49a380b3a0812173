-- Uses: file_readings AS readings, daily_summary
SELECT * FROM daily_summary

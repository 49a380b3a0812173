-- The stations' days in the dashboard's period.
-- Uses: daily_summary
SELECT daily_summary.*, display
FROM daily_summary JOIN stations USING (city)
WHERE date BETWEEN '2022-10-01' AND '2024-10-31'

-- Uses: station_days
SELECT city, date, display, (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS point_no, avg_temp
FROM station_days
WHERE season = 'Autumn'

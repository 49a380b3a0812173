-- Uses: daily_summary, station_distances
SELECT d.city, d.date, d.avg_temp, count(*) AS neighbours,
       median(n.avg_temp::DECIMAL(18, 9))::DOUBLE AS neighbour_median,
       (d.avg_temp::DECIMAL(18, 9) - median(n.avg_temp::DECIMAL(18, 9)))::DOUBLE AS deviation
FROM daily_summary d
JOIN station_distances s ON s.city = d.city AND s.other <> s.city AND km <= 50
JOIN daily_summary n ON n.city = s.other AND n.date = d.date AND n.avg_temp IS NOT NULL
GROUP BY d.city, d.date, d.avg_temp
HAVING neighbours >= 3 AND abs(deviation) > 8

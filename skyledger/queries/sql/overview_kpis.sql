-- Uses: station_days, station_hours
WITH sides AS (
    SELECT period, avg(avg_temp) AS avg_temp,
           (SELECT avg(feels_like_c) FROM station_hours h WHERE h.date BETWEEN since AND since + 29)
               AS avg_feels_like,
           sum(total_precipitation::DECIMAL(18, 9))::DOUBLE AS total_precip,
           avg(avg_wind_speed) AS avg_wind, avg(avg_humidity) AS avg_humidity,
           sum((extreme_hours > 0)::INT)::BIGINT AS extreme_days,
           coalesce((SELECT w.dominant_weather FROM station_days w WHERE w.date BETWEEN since AND since + 29
                     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), '-') AS dominant_weather
    FROM (VALUES ('current', DATE '2024-10-02'), ('previous', DATE '2024-09-02')) periods(period, since)
    LEFT JOIN station_days ON date BETWEEN since AND since + 29
    GROUP BY period, since
)
SELECT * FROM sides
UNION ALL
SELECT 'delta', c.avg_temp - p.avg_temp, c.avg_feels_like - p.avg_feels_like, c.total_precip - p.total_precip,
       c.avg_wind - p.avg_wind, c.avg_humidity - p.avg_humidity, c.extreme_days - p.extreme_days, NULL
FROM sides c JOIN sides p ON c.period = 'current' AND p.period = 'previous'

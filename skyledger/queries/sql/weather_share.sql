-- Uses: station_days
SELECT dominant_weather AS weather, count(*) AS days, (SELECT count(*) FROM station_days) AS total_days,
       (SELECT count(*) FROM station_days WHERE dominant_weather = 'Mostly bright') AS focus_days
FROM station_days
GROUP BY weather

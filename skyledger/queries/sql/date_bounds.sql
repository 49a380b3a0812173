SELECT min(ts::DATE) AS min_date, max(ts::DATE) AS max_date, count(DISTINCT ts::DATE) AS unique_days,
       count(DISTINCT (city, ts::DATE)) AS city_days
FROM readings

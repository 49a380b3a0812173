-- Uses: daily_summary, station_distances
WITH RECURSIVE extreme AS (
    SELECT city, date, extreme_hours, row_number() OVER (ORDER BY date, city) AS id
    FROM daily_summary SEMI JOIN stations USING (city)
    WHERE extreme_hours > 0
), links AS (
    SELECT a.id, b.id AS next_id
    FROM extreme a
    JOIN station_distances s ON s.city = a.city AND km <= 50
    JOIN extreme b ON b.city = s.other AND abs(a.date - b.date) <= 1
), reached(origin, id) AS (
    SELECT id, id FROM extreme
    UNION
    SELECT origin, next_id FROM reached JOIN links USING (id) WHERE next_id > origin
)
SELECT min(date) AS start_date, arg_min(city, id) AS first_city, max(date) AS end_date,
       count(DISTINCT city) AS cities, count(*) AS city_days, sum(extreme_hours)::BIGINT AS extreme_hours
FROM extreme JOIN (SELECT id, min(origin) AS system FROM reached GROUP BY id) USING (id)
GROUP BY system

WITH reported AS (
    SELECT city, ts::DATE AS date, count(DISTINCT hour(ts)) AS clock_hours FROM readings GROUP BY ALL
), expected AS (
    SELECT city, unnest(generate_series(least(min(date), DATE '2024-10-31'), DATE '2024-10-31', INTERVAL 1 DAY))::DATE
               AS date
    FROM stations LEFT JOIN reported USING (city)
    GROUP BY city
), lacking AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS run
    FROM expected LEFT JOIN reported USING (city, date)
    WHERE coalesce(clock_hours, 0) < 20
)
SELECT city, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days,
       (count(*) - count(clock_hours))::INT AS empty_days
FROM lacking
GROUP BY city, run

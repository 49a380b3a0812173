-- Uses: daily_summary
WITH cells AS (
    SELECT city, month_start, month_start + unnest(range(day(last_day(month_start))))::INT AS date
    FROM (SELECT DISTINCT city, make_date(year, month, 1) AS month_start FROM daily_summary)
)
SELECT city, date,
       (dense_rank() OVER (PARTITION BY city, month_start ORDER BY date_trunc('week', date)))::INT AS week_row,
       isodow(date)::INT AS weekday, week(date)::INT AS iso_week, season IS NOT NULL AS has_data, avg_temp,
       CASE WHEN avg_temp < -5 THEN 1 WHEN avg_temp < 5 THEN 2 WHEN avg_temp < 12 THEN 3
            WHEN avg_temp < 20 THEN 4 WHEN avg_temp < 26 THEN 5 WHEN avg_temp >= 26 THEN 6 END AS temp_band,
       total_precipitation, dominant_weather
FROM cells LEFT JOIN daily_summary USING (city, date)

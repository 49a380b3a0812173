-- Uses: kept_readings
WITH delivered AS (
    SELECT city, ts, count(*) AS copies,
           arg_min(len([v FOR v IN [temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh,
                                    humidity_pct, pressure_hpa, cloud_cover_pct] IF NOT isnan(v)]), reading_id)
               AS present
    FROM readings
    GROUP BY city, ts
), kept AS (
    SELECT *, list_count([temperature_c, feels_like_c, precipitation_mm, wind_speed_kmh,
                          humidity_pct, pressure_hpa, cloud_cover_pct]) AS usable
    FROM kept_readings JOIN delivered USING (city, ts) LEFT JOIN weather_codes ON code = weather_code
)
SELECT city, year(ts)::INT AS year, month(ts)::INT AS month, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out,
       rows_in - rows_out AS dropped, count(*) FILTER (fetched_at::DATE - ts::DATE > 7) AS late_rows,
       count(*) - count(code) AS unknown_codes, sum(7 - present)::BIGINT AS missing_values,
       sum(present - usable)::BIGINT AS nulled_values, 100 * sum(usable) / (7 * count(*)) AS quality_score
FROM kept
GROUP BY 1, 2, 3

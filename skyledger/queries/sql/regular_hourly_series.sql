-- Uses: measured_values
WITH grid AS (
    SELECT city, date + to_hours(hour) AS ts
    FROM (SELECT DISTINCT city, ts::DATE AS date FROM kept_readings), range(24) AS clock(hour)
), bridged AS (
    SELECT g.city, g.ts, g.measure, a.ts < g.ts AS is_estimate,
           if(a.ts = g.ts, a.value, round_even(
               (a.value::DECIMAL(24, 9) * 100 * epoch_us(b.ts - g.ts)
                + b.value::DECIMAL(24, 9) * 100 * epoch_us(g.ts - a.ts))::DOUBLE / epoch_us(b.ts - a.ts), 0
           ) / 100) AS value
    FROM (SELECT * FROM grid, (SELECT DISTINCT measure FROM measured_values)) g
    ASOF JOIN measured_values a ON a.city = g.city AND a.measure = g.measure AND a.ts <= g.ts
    ASOF JOIN measured_values b ON b.city = g.city AND b.measure = g.measure AND b.ts >= g.ts
    WHERE a.ts = g.ts OR (g.measure <> 'precipitation_mm' AND b.ts <= a.ts + INTERVAL 6 HOUR)
)
SELECT city, ts,
       max(value) FILTER (measure = 'temperature_c') AS temperature_c,
       max(value) FILTER (measure = 'feels_like_c') AS feels_like_c,
       max(value) FILTER (measure = 'precipitation_mm') AS precipitation_mm,
       max(value) FILTER (measure = 'wind_speed_kmh') AS wind_speed_kmh,
       max(value) FILTER (measure = 'humidity_pct') AS humidity_pct,
       max(value) FILTER (measure = 'pressure_hpa') AS pressure_hpa,
       max(value) FILTER (measure = 'cloud_cover_pct') AS cloud_cover_pct,
       (count(*) FILTER (is_estimate))::INT AS estimated
FROM grid LEFT JOIN bridged USING (city, ts)
GROUP BY city, ts

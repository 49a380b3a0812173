-- Heating and cooling degree days per city and month: how far, summed over its days, the daily mean
-- temperature lay below and above :base degrees. An example of a report that is added as a file.
WITH distances AS (
    SELECT city, year, month, CAST(avg_temp AS DECIMAL(8, 4)) - CAST(:base AS DECIMAL(8, 4)) AS above_base
    FROM daily_summary
)
SELECT city, year, month, count(above_base) AS days,
       CAST(sum(abs(above_base) - above_base) / 2 AS DOUBLE) AS heating_degree_days,
       CAST(sum(abs(above_base) + above_base) / 2 AS DOUBLE) AS cooling_degree_days
FROM distances
GROUP BY city, year, month

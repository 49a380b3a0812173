SELECT year, month, (row_number() OVER (ORDER BY year DESC, month DESC))::INT AS position
FROM (SELECT DISTINCT year(ts)::INT AS year, month(ts)::INT AS month FROM readings)

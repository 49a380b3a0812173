-- The stations' hours in the dashboard's period.
-- Uses: hourly_enriched
SELECT * FROM hourly_enriched SEMI JOIN stations USING (city)
WHERE date BETWEEN '2022-10-01' AND '2024-10-31'

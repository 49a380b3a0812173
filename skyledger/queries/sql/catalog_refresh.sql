-- Uses: hourly_enriched
SELECT unnest(['weather_hourly', 'daily_summary']) AS table_name,
       unnest([count(*), count(DISTINCT (city, date))]) AS row_count,
       count(DISTINCT city) AS cities, count(DISTINCT (city, year, month)) AS city_months,
       min(date) AS first_date, max(date) AS last_date
FROM hourly_enriched

-- Uses: days_by_kind
SELECT CASE kind WHEN 'hot' THEN 'Hottest Day' WHEN 'cold' THEN 'Coldest Day' ELSE 'Rainiest Day' END AS category,
       city, date, (number + 0)::VARCHAR || unit AS value, number AS sort_value
FROM days_by_kind
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY severity DESC NULLS LAST, city, date) <= 10

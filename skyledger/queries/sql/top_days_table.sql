-- Uses: days_by_kind
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY severity DESC NULLS LAST, city, date))::INT AS position,
       city, date, display, strftime(date, '%d %b %Y') AS date_text,
       round(number::DECIMAL(18, 9), 1)::DOUBLE AS value,
       coalesce(printf('%.1f %s', value, unit), '—') AS value_text, dominant_weather
FROM days_by_kind JOIN stations USING (city)
WHERE date BETWEEN '2022-10-01' AND '2024-10-31'
QUALIFY position <= 10

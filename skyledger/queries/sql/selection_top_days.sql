-- Uses: selection_cities, days_by_kind
SELECT selection_id, kind,
       (row_number() OVER (PARTITION BY selection_id, kind ORDER BY severity DESC NULLS LAST, city, date))::INT
           AS position,
       city, date, round(number::DECIMAL(18, 9), 1)::DOUBLE AS value
FROM selection_cities JOIN days_by_kind USING (city)
WHERE date BETWEEN period_start AND period_end
QUALIFY position <= 10

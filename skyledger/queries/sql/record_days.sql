-- Uses: days_by_kind
SELECT city, kind, date, number AS value, lag(number) OVER history AS previous_record,
       lag(date) OVER history AS previous_date
FROM (
    FROM days_by_kind
    WHERE number IS NOT NULL
    QUALIFY (severity > max(severity) OVER (
        PARTITION BY city, kind ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
WINDOW history AS (PARTITION BY city, kind ORDER BY date)
QUALIFY previous_date IS NOT NULL

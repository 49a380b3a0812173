-- Uses: selection_cities, daily_summary
WITH chosen AS (
    SELECT selection_id, date
    FROM selection_cities JOIN daily_summary USING (city)
    WHERE date BETWEEN period_start AND period_end AND wanted_season IN ('All', season)
)
SELECT selection_id, period_start, period_end, count(date) AS city_days, count(DISTINCT date) AS unique_days
FROM selection_periods LEFT JOIN chosen USING (selection_id)
GROUP BY ALL

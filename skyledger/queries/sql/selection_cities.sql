-- One row per saved filter set and distinct city.
-- Uses: selection_periods
SELECT selection_id, season AS wanted_season, period_start, period_end, unnest(list_distinct(city_list)) AS city
FROM selection_periods

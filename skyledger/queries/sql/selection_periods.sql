-- Each saved filter set with its resolved dates.
WITH bounded AS (
    SELECT *, preset = 'custom' AND start_date IS NOT NULL AND end_date IS NOT NULL AS is_custom,
           (SELECT min(ts::DATE) FROM readings) AS earliest, (SELECT max(ts::DATE) FROM readings) AS latest
    FROM selections
)
SELECT selection_id, city_list, season,
       CASE WHEN is_custom THEN start_date WHEN preset = 'last_7' THEN greatest(earliest, latest - 6)
            WHEN preset = 'last_30' THEN greatest(earliest, latest - 29) ELSE earliest END AS period_start,
       if(is_custom, end_date, latest) AS period_end
FROM bounded

-- Uses: landing_dates, validate_landed_files
SELECT date, count(city) AS expected, count(*) FILTER (valid) AS valid_cities,
       count(*) FILTER (errors = 'file not found') AS missing_files,
       count(*) FILTER (errors = 'invalid JSON') AS invalid_json,
       expected - valid_cities - missing_files - invalid_json AS incomplete,
       valid_cities > 0 AS passed
FROM landing_dates LEFT JOIN validate_landed_files USING (date)
GROUP BY date

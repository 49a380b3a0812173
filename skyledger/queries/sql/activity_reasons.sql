-- Uses: daily_summary
WITH rules(activity, rule_no, measure, test, a, b, worth) AS (VALUES
    ('running', 1, 'avg_temp', 'within', 5, 22, 40),
    ('running', 2, 'total_precipitation', 'below', 2, NULL, 30),
    ('running', 3, 'max_wind_speed', 'below', 30, NULL, 20),
    ('running', 4, 'extreme_hours', 'within', 0, 0, 10),
    ('cycling', 1, 'avg_temp', 'within', 10, 25, 40),
    ('cycling', 2, 'total_precipitation', 'below', 1, NULL, 30),
    ('cycling', 3, 'max_wind_speed', 'below', 25, NULL, 20),
    ('cycling', 4, 'avg_humidity', 'below', 85, NULL, 10),
    ('hiking', 1, 'avg_temp', 'within', 5, 25, 40),
    ('hiking', 2, 'total_precipitation', 'below', 5, NULL, 30),
    ('hiking', 3, 'max_wind_speed', 'below', 40, NULL, 20),
    ('hiking', 4, 'extreme_hours', 'within', 0, 0, 10),
    ('picnic', 1, 'avg_temp', 'within', 18, 28, 40),
    ('picnic', 2, 'total_precipitation', 'within', 0, 0, 30),
    ('picnic', 3, 'max_wind_speed', 'below', 20, NULL, 20),
    ('picnic', 4, 'avg_cloud_cover', 'below', 70, NULL, 10),
    ('photography', 1, 'avg_temp', 'within', -5, 30, 20),
    ('photography', 2, 'total_precipitation', 'below', 3, NULL, 30),
    ('photography', 3, 'avg_cloud_cover', 'within', 20, 80, 30),
    ('photography', 4, 'max_wind_speed', 'below', 50, NULL, 20),
    ('stay_home', 1, 'extreme_hours', 'above', 0, NULL, 40),
    ('stay_home', 2, 'total_precipitation', 'above', 10, NULL, 30),
    ('stay_home', 3, 'max_wind_speed', 'above', 50, NULL, 20),
    ('stay_home', 4, 'avg_temp', 'outside', -5, 32, 10)
), measured AS (
    SELECT city, date,
           unnest(['avg_temp', 'total_precipitation', 'max_wind_speed',
                   'avg_humidity', 'avg_cloud_cover', 'extreme_hours']) AS measure,
           unnest([avg_temp, total_precipitation, max_wind_speed,
                   avg_humidity, avg_cloud_cover, extreme_hours]) AS value
    FROM daily_summary
)
SELECT city, date, activity, rule_no, measure, value,
       CASE WHEN value IS NULL THEN 'missing'
            WHEN CASE test WHEN 'below' THEN value < a WHEN 'above' THEN value > a
                           ELSE (value BETWEEN a AND b) = (test = 'within') END THEN 'met'
            ELSE 'not_met' END AS status,
       if(status = 'met', worth, 0) AS points
FROM measured JOIN rules USING (measure)

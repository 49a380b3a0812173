-- Uses: landing_dates, file_verdicts
SELECT city, date, coalesce(v.errors = '', false) AS valid, coalesce(v.records, 0) AS records,
       coalesce(v.errors, 'file not found') AS errors
FROM (SELECT city, unnest((SELECT list(date) FROM landing_dates)) AS date FROM stations)
LEFT JOIN file_verdicts v
    ON file_path = strftime(date, 'raw/year=%Y/month=%m/day=%d/') || city || strftime(date, '_%Y%m%d.json')

-- Uses: file_verdicts
SELECT landed_at::DATE AS landed_date, count(*) AS files, count(*) FILTER (errors = '') AS valid,
       count(*) FILTER (invalid_json) AS invalid_json, count(*) FILTER (missing_fields) AS missing_fields,
       count(*) FILTER (too_few_records) AS too_few_records
FROM file_verdicts
GROUP BY landed_date

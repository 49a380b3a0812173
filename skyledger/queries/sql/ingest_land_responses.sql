-- Uses: landed_payloads
SELECT city, target_date,
       CASE WHEN city NOT IN (SELECT city FROM stations) THEN 'unknown city'
            WHEN file_path IS NULL THEN 'failed' ELSE 'landed' END AS status,
       attempts, fetch_id, file_path, source
FROM (SELECT city, target_date, count(DISTINCT fetch_id) AS attempts FROM fetch_responses GROUP BY ALL)
LEFT JOIN landed_payloads USING (city, target_date)

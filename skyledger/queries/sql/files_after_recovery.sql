-- The raw folder after landing the city-days that the rerun plan wants fetched again.
-- Uses: landed_payloads, rerun_plan
SELECT file_path, landed_at, body
FROM (
    SELECT file_path, landed_at, body, 1 AS age FROM raw_files
    UNION ALL
    SELECT file_path, landed_at, body, 0
    FROM landed_payloads l JOIN rerun_plan p ON p.city = l.city AND processing_date = target_date AND NOT skip_ingest
)
QUALIFY age = min(age) OVER (PARTITION BY file_path)

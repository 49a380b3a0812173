-- The raw folder after landing the last thirty days over it.
-- Uses: landed_payloads
SELECT file_path, landed_at, body
FROM (
    SELECT file_path, landed_at, body, 1 AS age FROM raw_files
    UNION ALL
    SELECT file_path, landed_at, body, 0 FROM landed_payloads
    WHERE target_date BETWEEN '2024-10-09' AND '2024-11-07'
)
QUALIFY age = min(age) OVER (PARTITION BY file_path)

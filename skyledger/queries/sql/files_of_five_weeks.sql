-- The raw folder after landing 2024-10-01 to 2024-11-07 into an empty one.
-- Uses: landed_payloads
SELECT file_path, landed_at, body FROM landed_payloads WHERE target_date BETWEEN '2024-10-01' AND '2024-11-07'

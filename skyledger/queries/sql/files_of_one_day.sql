-- The raw folder after landing 2024-11-01 into an empty one.
-- Uses: landed_payloads
SELECT file_path, landed_at, body FROM landed_payloads WHERE target_date = '2024-11-01'

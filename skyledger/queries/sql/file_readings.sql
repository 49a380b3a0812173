-- The flattened payloads as readings, numbered by path and position.
-- Uses: flatten_payloads
SELECT row_number() OVER (ORDER BY file_path, pos) AS reading_id, * FROM flatten_payloads

-- The latest usable answer per city, date and endpoint, as a file named after the request.
-- Uses: usable_responses
SELECT fetch_id || '.json' AS file_path, fetched_at AS landed_at, body, city, target_date, source
FROM usable_responses
QUALIFY row_number() OVER (PARTITION BY city, target_date, source ORDER BY fetched_at DESC, fetch_id DESC) = 1

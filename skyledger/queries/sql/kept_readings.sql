-- The first reading of each city and time.
-- Uses: checked_readings
SELECT * FROM checked_readings
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY reading_id) = 1

-- The values that screening removes, and why.
-- Uses: stuck_sensors, neighbour_check
SELECT v.*, if(r.city IS NULL, 'drifting', 'stuck') AS reason
FROM measured_values v
LEFT JOIN stuck_sensors r ON r.city = v.city AND r.measure = v.measure AND v.ts BETWEEN r.start_ts AND r.end_ts
LEFT JOIN neighbour_check d ON d.city = v.city AND d.date = v.ts::DATE
WHERE r.city IS NOT NULL OR (d.city IS NOT NULL AND v.measure = 'temperature_c')

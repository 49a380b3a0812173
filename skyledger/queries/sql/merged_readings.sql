-- The history without the city-days that the raw files hold, plus the raw files' readings.
-- Uses: file_readings
SELECT *, 'kept' AS outcome FROM readings r
WHERE NOT EXISTS (FROM file_readings f WHERE f.city = r.city AND f.ts::DATE = r.ts::DATE)
UNION ALL BY NAME
SELECT *, if(EXISTS (FROM readings r WHERE f.city = r.city AND f.ts::DATE = r.ts::DATE), 'replaced', 'inserted')
              AS outcome
FROM file_readings f

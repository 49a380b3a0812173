-- The history, and the recent readings at the times that it lacks.
SELECT * FROM readings
UNION ALL BY NAME
SELECT * FROM recent_readings ANTI JOIN readings USING (city, ts)

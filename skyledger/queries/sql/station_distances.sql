-- The great-circle distance between any two stations that could be within 50 km of each other.
SELECT a.city, b.city AS other,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(a.lat - b.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2
       ))) AS km
FROM stations a JOIN stations b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5

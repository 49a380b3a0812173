-- Uses: labelled_hours
SELECT * FROM labelled_hours WHERE city = 'ostrevin'

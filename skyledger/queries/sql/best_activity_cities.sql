-- Uses: activity_scores
SELECT country, date, activity,
       (row_number() OVER (PARTITION BY country, date, activity ORDER BY score DESC, city))::INT AS position,
       city, display, score, verdict
FROM activity_scores JOIN stations USING (city)
WHERE activity <> 'stay_home' AND score >= 40
QUALIFY position <= 3

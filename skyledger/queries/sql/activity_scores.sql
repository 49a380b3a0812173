-- Uses: activity_reasons
SELECT city, date, activity, sum(points)::INT AS score,
       CASE WHEN score >= 80 THEN 'Excelent' WHEN score >= 60 THEN 'Bun'
            WHEN score >= 40 THEN 'Acceptabil' ELSE 'Nu recomandam' END AS verdict
FROM activity_reasons
GROUP BY city, date, activity

SELECT source, city, count(DISTINCT record) AS occurrences
FROM (
    SELECT 'readings' AS source, city, reading_id AS record FROM readings
    UNION ALL SELECT 'fetch_responses', city, fetch_id FROM fetch_responses
    UNION ALL SELECT 'selections', unnest(city_list), selection_id FROM selections
) ANTI JOIN stations USING (city)
WHERE city IS NOT NULL
GROUP BY ALL

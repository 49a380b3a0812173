-- Uses: usable_responses
SELECT city, target_date, count(DISTINCT fetch_id) AS attempts, max(fetched_at) AS last_attempt_at,
       first(
           CASE WHEN http_status IS NULL THEN 'no answer' WHEN http_status = 200 THEN 'not a JSON object'
                ELSE 'HTTP ' || http_status END
           ORDER BY fetched_at DESC, fetch_id DESC
       ) AS last_error
FROM fetch_responses ANTI JOIN usable_responses USING (city, target_date)
GROUP BY city, target_date

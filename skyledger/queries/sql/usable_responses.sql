-- The answers with status 200 and a JSON object, and the endpoint that gave them.
SELECT *, if(fetched_at::DATE - target_date > 7, 'archive', 'forecast') AS source
FROM fetch_responses
WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')

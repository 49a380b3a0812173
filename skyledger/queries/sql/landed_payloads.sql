-- The file that is landed for each station and date.
-- Uses: usable_responses
SELECT city, target_date, fetch_id, source, fetched_at AS landed_at,
       strftime(target_date, 'raw/year=%Y/month=%m/day=%d/') || city || strftime(target_date, '_%Y%m%d.json')
           AS file_path,
       json_merge_patch(body, json_object('_metadata', json_object('city', city)))::VARCHAR AS body
FROM usable_responses SEMI JOIN stations USING (city)
QUALIFY row_number() OVER (PARTITION BY city, target_date ORDER BY fetched_at DESC, fetch_id DESC) = 1

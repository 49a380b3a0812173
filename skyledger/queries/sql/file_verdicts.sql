-- What is wrong with each '.json' file.
-- Uses: payload_files
SELECT file_path, landed_at, records, doc IS NULL AS invalid_json,
       doc IS NOT NULL AND len(missing) > 0 AS missing_fields,
       has_hourly AND records < 20 AS too_few_records,
       CASE WHEN doc IS NULL THEN 'invalid JSON' ELSE concat_ws(
           '; ', nullif(array_to_string(missing, '; '), ''),
           CASE WHEN too_few_records THEN 'too few records: ' || records || ' < 20' END
       ) END AS errors
FROM (
    SELECT *, ['missing top-level field: ' || k FOR k IN ['latitude', 'longitude', 'hourly', 'hourly_units']
               IF NOT list_contains(top_keys, k)]
           || ['missing hourly field: ' || k FOR k IN ['time', 'temperature_2m', 'precipitation', 'wind_speed_10m']
               IF has_hourly AND NOT list_contains(hourly_keys, k)] AS missing
    FROM (
        SELECT *, coalesce(len(times), 0)::INT AS records, json_keys(doc) AS top_keys,
               coalesce(json_keys(doc, '$.hourly'), []) AS hourly_keys,
               list_contains(json_keys(doc), 'hourly') IS TRUE AS has_hourly
        FROM payload_files
    )
)

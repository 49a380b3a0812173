-- Uses: payload_files, flatten_payloads
SELECT file_path,
       CASE WHEN doc IS NULL THEN 'invalid_json' WHEN n = 0 THEN 'no_times'
            WHEN ragged > 0 THEN 'ragged_lists' WHEN usable < n THEN 'bad_times' END AS reason,
       if(n = 0, 0, ragged)::INT AS ragged_lists, (n - usable)::INT AS bad_times, usable::INT AS usable_rows
FROM (
    SELECT file_path, doc, coalesce(len(times), 0) AS n,
           (SELECT count(*) FROM flatten_payloads f WHERE f.file_path = p.file_path) AS usable,
           len([k FOR k IN ['temperature_2m', 'apparent_temperature', 'precipitation', 'wind_speed_10m',
                            'relative_humidity_2m', 'pressure_msl', 'cloud_cover', 'weather_code']
                IF json_array_length(doc, '$.hourly.' || k) NOT IN (0, len(times))]) AS ragged
    FROM payload_files p
)
WHERE reason IS NOT NULL

-- The '.json' files, with their document if it is a JSON object.
SELECT *, (doc -> '$.hourly.time')::VARCHAR[] AS times,
       coalesce(nullif(doc ->> '$._metadata.city', ''),
                split_part(regexp_extract(file_path, '([^/]*)\.json$', 1), '_', 1)) AS city
FROM (
    SELECT file_path, landed_at,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM raw_files
    WHERE ends_with(file_path, '.json')
)

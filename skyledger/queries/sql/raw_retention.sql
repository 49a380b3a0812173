SELECT regexp_extract(file_path, '^(.*)/', 1) AS folder,
       count(*) FILTER (expired) AS expired_files, sum(if(expired, strlen(body), 0))::BIGINT AS expired_bytes,
       count(*) FILTER (NOT expired) AS kept_files, sum(if(expired, 0, strlen(body)))::BIGINT AS kept_bytes
FROM (SELECT *, landed_at < TIMESTAMP '2024-08-10' AS expired FROM raw_files)
GROUP BY folder

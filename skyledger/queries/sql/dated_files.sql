-- The readable files that lie directly in a date's folder.
-- Uses: payload_files
SELECT file_path, city,
       try_strptime(regexp_extract(file_path, '^raw/(year=\d{4}/month=\d\d/day=\d\d)/[^/]*$', 1),
                    'year=%Y/month=%m/day=%d')::DATE AS folder_date
FROM payload_files
WHERE doc IS NOT NULL AND folder_date IS NOT NULL

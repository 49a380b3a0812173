-- Uses: dated_files, flatten_payloads
SELECT city, count(DISTINCT file_path) AS files, count(ts) AS rows_in, count(DISTINCT ts) AS rows_out,
       count(ts) - count(DISTINCT ts) AS dropped, count(DISTINCT ts::DATE) AS daily_rows
FROM dated_files LEFT JOIN flatten_payloads USING (file_path, city)
WHERE folder_date BETWEEN '2024-10-26' AND '2024-11-01'
GROUP BY city

-- Uses: validation_gate, dated_files, flatten_payloads
WITH batch_days AS (
    SELECT folder_date, city, ts::DATE AS date, count(*) AS delivered, count(DISTINCT ts) AS kept,
           folder_date = max(folder_date) OVER (PARTITION BY city, ts::DATE) AS stays
    FROM dated_files JOIN flatten_payloads USING (file_path, city)
    WHERE folder_date IN (SELECT date FROM validation_gate WHERE passed)
    GROUP BY folder_date, city, ts::DATE
)
SELECT g.date AS processing_date, if(passed, 'SUCCEEDED', 'FAILED') AS status, valid_cities,
       (SELECT coalesce(sum(delivered), 0)::BIGINT FROM batch_days WHERE folder_date = g.date) AS rows_in,
       (SELECT coalesce(sum(kept), 0)::BIGINT FROM batch_days WHERE folder_date = g.date) AS rows_out,
       (SELECT count(*) FROM batch_days WHERE folder_date = g.date) AS daily_rows,
       (SELECT coalesce(sum(kept), 0)::BIGINT FROM batch_days b WHERE stays AND b.date = g.date) AS stored_hours
FROM validation_gate g

-- Uses: files_after_recovery AS raw_files, file_verdicts, dated_files, flatten_payloads
WITH checked AS (
    SELECT city, processing_date, skip_ingest, (errors = '') IS TRUE AS valid,
           bool_or((errors = '') IS TRUE) OVER (PARTITION BY processing_date) AS passed
    FROM rerun_plan LEFT JOIN file_verdicts ON file_path =
        strftime(processing_date, 'raw/year=%Y/month=%m/day=%d/') || city || strftime(processing_date, '_%Y%m%d.json')
), stored AS (
    SELECT city, ts::DATE AS processing_date, count(DISTINCT ts) AS hours
    FROM dated_files JOIN flatten_payloads USING (file_path, city)
    WHERE folder_date IN (SELECT processing_date FROM checked WHERE passed)
    GROUP BY folder_date, city, ts::DATE
    QUALIFY folder_date = max(folder_date) OVER (PARTITION BY city, ts::DATE)
)
SELECT city, processing_date, if(passed, 'SUCCEEDED', 'FAILED') AS run_status,
       NOT skip_ingest AND fetch_id IS NOT NULL AS landed, valid, coalesce(hours, 0) AS stored_hours,
       NOT passed AS still_planned
FROM checked
LEFT JOIN stored USING (city, processing_date)
LEFT JOIN (SELECT city, target_date AS processing_date, fetch_id FROM landed_payloads) USING (city, processing_date)

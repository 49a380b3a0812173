-- What each step counts when the daily job runs for those dates in order; the audit trail without its run ids.
-- Uses: files_of_five_weeks AS raw_files, file_verdicts, dated_files, flatten_payloads
WITH gates AS (
    SELECT date, count(errors) AS landed, count(*) FILTER (errors = '') AS valid,
           (SELECT count(*) FROM stations) AS expected, if(valid > 0, 'SUCCEEDED', 'FAILED') AS run_status
    FROM (SELECT DATE '2024-10-01' + n::INT AS date FROM range(38) AS offsets(n))
    LEFT JOIN (landed_payloads JOIN file_verdicts USING (file_path)) ON target_date = date
    GROUP BY date
), batch_days AS (
    SELECT folder_date, count(*) AS delivered, count(DISTINCT ts) AS kept,
           lead(folder_date, 1, DATE 'infinity') OVER (PARTITION BY city, ts::DATE ORDER BY folder_date) AS replaced_on
    FROM dated_files JOIN flatten_payloads USING (file_path, city)
    WHERE folder_date IN (SELECT date FROM gates WHERE valid > 0)
    GROUP BY folder_date, city, ts::DATE
)
SELECT date AS processing_date, 'Ingest' AS step_name, run_status, landed AS ok_cities,
       expected - landed AS failed_cities, NULL::BIGINT AS rows_in, NULL::BIGINT AS hourly_rows,
       NULL::BIGINT AS daily_rows
FROM gates
UNION ALL
SELECT date, 'Validate', run_status, valid, expected - valid, NULL, NULL, NULL FROM gates
UNION ALL
SELECT date, 'ETL', run_status, NULL, NULL,
       coalesce(sum(delivered), 0)::BIGINT, coalesce(sum(kept), 0)::BIGINT, count(kept)
FROM gates LEFT JOIN batch_days ON folder_date = date
WHERE valid > 0
GROUP BY date, run_status
UNION ALL
SELECT date, 'RefreshCatalog', run_status, NULL, NULL, NULL, coalesce(sum(kept), 0)::BIGINT, count(kept)
FROM gates LEFT JOIN batch_days ON folder_date <= date AND date < replaced_on
WHERE valid > 0
GROUP BY date, run_status

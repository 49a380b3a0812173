-- Uses: run_metrics
SELECT city, processing_date, run_id AS last_run_id, status AS last_status,
       count(*) OVER (PARTITION BY city, processing_date) AS runs,
       len([s FOR s IN steps IF s.step_name = 'ETL']) > 0 AS skip_ingest
FROM (SELECT run_id, started_at, steps, unnest(list_distinct(city_list)) AS city FROM job_runs)
JOIN run_metrics USING (run_id)
QUALIFY row_number() OVER (PARTITION BY city, processing_date ORDER BY started_at DESC, run_id DESC) = 1
    AND status <> 'SUCCEEDED'

SELECT run_id, processing_date,
       CASE WHEN finished_at IS NULL THEN 'RUNNING'
            WHEN len([s FOR s IN steps IF s.step_name = 'RefreshCatalog' AND s.status = 'SUCCEEDED']) > 0
            THEN 'SUCCEEDED' ELSE 'FAILED' END AS status,
       (status = 'SUCCEEDED')::INT AS success, (status = 'FAILED')::INT AS failure,
       len([s FOR s IN steps IF s IS NOT NULL])::INT AS steps_run,
       len([s FOR s IN steps IF s.status = 'FAILED'])::INT AS steps_failed,
       round(coalesce(list_sum([s.duration_seconds::DECIMAL(18, 9) FOR s IN steps]), 0), 2)::DOUBLE
           AS duration_seconds
FROM job_runs

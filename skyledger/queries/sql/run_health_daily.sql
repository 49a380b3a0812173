-- Uses: run_metrics
SELECT started_at::DATE AS run_date, sum(success)::BIGINT AS succeeded, sum(failure)::BIGINT AS failed,
       count(*) FILTER (status = 'RUNNING') AS unfinished,
       avg(success) FILTER (status <> 'RUNNING') AS success_rate,
       avg(duration_seconds) FILTER (status <> 'RUNNING') AS mean_duration,
       coalesce(sum(list_sum([s.attempts - 1 FOR s IN steps IF s.attempts > 1])), 0)::BIGINT AS retries,
       failed > 0 AS alarm
FROM job_runs JOIN run_metrics USING (run_id)
GROUP BY run_date

WITH executed AS (
    SELECT *, CASE WHEN error_text IS NOT NULL THEN split_part(error_text, ':', 1) END AS kind
    FROM (SELECT unnest(steps, recursive := true) FROM job_runs)
    WHERE status IN ('SUCCEEDED', 'FAILED')
)
SELECT step_name, count(*) AS executions, count(*) FILTER (status = 'FAILED') AS failures,
       count(*) FILTER (attempts > 1) AS retried, avg(duration_seconds) AS mean_duration,
       first(kind ORDER BY occurrences DESC, kind) AS usual_error
FROM (SELECT *, count(kind) OVER (PARTITION BY step_name, kind) AS occurrences FROM executed)
GROUP BY step_name

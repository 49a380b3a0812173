-- Uses: latest_responses AS raw_files, flatten_payloads
WITH temperatures AS (
    SELECT r.city, target_date, source, ts, temperature_c
    FROM flatten_payloads JOIN latest_responses r USING (file_path)
    QUALIFY pos = min(pos) OVER (PARTITION BY file_path, ts) AND temperature_c BETWEEN -50 AND 55
), revisions AS (
    SELECT city, target_date, a.temperature_c - f.temperature_c AS revision
    FROM temperatures a JOIN temperatures f USING (city, target_date, ts)
    WHERE a.source = 'archive' AND f.source = 'forecast'
)
SELECT city, count(DISTINCT target_date) AS days, count(*) AS pairs, avg(revision) AS mean_revision,
       avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
FROM revisions
GROUP BY city

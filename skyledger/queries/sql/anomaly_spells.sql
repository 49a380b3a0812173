-- Uses: temperature_anomalies
SELECT city, min(date) AS start_date, max(date) AS end_date, kind, count(*)::INT AS days,
       first(anomaly ORDER BY abs(anomaly) DESC, date) AS peak_anomaly,
       first(date ORDER BY abs(anomaly) DESC, date) AS peak_date
FROM (
    SELECT *, if(anomaly > 0, 'warm', 'cold') AS kind,
           date - (row_number() OVER (PARTITION BY city, anomaly > 0 ORDER BY date))::INT AS run
    FROM temperature_anomalies
    WHERE abs(anomaly) >= 3
)
GROUP BY city, kind, run
HAVING count(*) >= 3

-- Uses: daily_summary
SELECT date,
       max(avg_temp) FILTER (city = 'velmora') AS velmora_temp,
       max(avg_temp) FILTER (city = 'ostrevin') AS ostrevin_temp,
       max(avg_temp) FILTER (city = 'calvessa') AS calvessa_temp,
       max(avg_temp) FILTER (city = 'tirnovale') AS tirnovale_temp
FROM daily_summary
WHERE date >= '2023-11-02'
GROUP BY date

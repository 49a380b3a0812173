-- Uses: calendar_heatmap
SELECT * FROM calendar_heatmap

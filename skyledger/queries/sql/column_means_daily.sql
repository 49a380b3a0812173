-- Uses: station_days
SELECT unnest([
    {measure: 'avg_temp', mean: avg(avg_temp), value_count: count(avg_temp)},
    {measure: 'min_temp', mean: avg(min_temp), value_count: count(min_temp)},
    {measure: 'max_temp', mean: avg(max_temp), value_count: count(max_temp)},
    {measure: 'total_precipitation', mean: avg(total_precipitation), value_count: count(total_precipitation)},
    {measure: 'avg_humidity', mean: avg(avg_humidity), value_count: count(avg_humidity)},
    {measure: 'avg_wind_speed', mean: avg(avg_wind_speed), value_count: count(avg_wind_speed)},
    {measure: 'max_wind_speed', mean: avg(max_wind_speed), value_count: count(max_wind_speed)},
    {measure: 'avg_cloud_cover', mean: avg(avg_cloud_cover), value_count: count(avg_cloud_cover)},
    {measure: 'extreme_hours', mean: avg(extreme_hours), value_count: count(extreme_hours)}
], recursive := true)
FROM station_days
WHERE season = 'Autumn'

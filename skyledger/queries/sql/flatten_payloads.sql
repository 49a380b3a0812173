-- Uses: payload_files
SELECT file_path, pos::INT AS pos, city, try_strptime(stamp, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) AS ts,
       latitude, longitude,
       nullif(t, 'NaN') AS temperature_c, nullif(f, 'NaN') AS feels_like_c,
       nullif(p, 'NaN') AS precipitation_mm, nullif(w, 'NaN') AS wind_speed_kmh,
       nullif(h, 'NaN') AS humidity_pct, nullif(q, 'NaN') AS pressure_hpa,
       nullif(c, 'NaN') AS cloud_cover_pct, try_cast(trunc(code) AS BIGINT) AS weather_code
FROM (
    SELECT file_path, city, unnest(range(len(times))) AS pos, unnest(times) AS stamp,
           (doc ->> 'latitude')::DOUBLE AS latitude, (doc ->> 'longitude')::DOUBLE AS longitude,
           unnest((doc -> '$.hourly.temperature_2m')::DOUBLE[]) AS t,
           unnest((doc -> '$.hourly.apparent_temperature')::DOUBLE[]) AS f,
           unnest((doc -> '$.hourly.precipitation')::DOUBLE[]) AS p,
           unnest((doc -> '$.hourly.wind_speed_10m')::DOUBLE[]) AS w,
           unnest((doc -> '$.hourly.relative_humidity_2m')::DOUBLE[]) AS h,
           unnest((doc -> '$.hourly.pressure_msl')::DOUBLE[]) AS q,
           unnest((doc -> '$.hourly.cloud_cover')::DOUBLE[]) AS c,
           unnest((doc -> '$.hourly.weather_code')::DOUBLE[]) AS code
    FROM payload_files
)
WHERE regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?') AND ts IS NOT NULL

-- Weather on each facility's arrival-series dates, filled forward then backward.
WITH wp AS (
  SELECT fetch_id, location_id, endpoint, fetched_at, payload FROM weather_payloads
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload, '$.daily.time') = 'ARRAY'
),
we AS (SELECT wp.*, unnest(range(CAST(json_array_length(payload, '$.daily.time') AS BIGINT))) AS i FROM wp),
wdec AS (
  SELECT location_id, endpoint, fetch_id, fetched_at,
         TRY_CAST(json_extract_string(payload, '$.daily.time[' || i || ']') AS DATE) AS date,
         TRY_CAST(json_extract(payload, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temp_max,
         TRY_CAST(json_extract(payload, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS temp_min,
         TRY_CAST(json_extract(payload, '$.daily.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temp_mean,
         TRY_CAST(json_extract(payload, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS precip_mm,
         TRY_CAST(json_extract(payload, '$.daily.rain_sum[' || i || ']') AS DOUBLE) AS rain_mm,
         TRY_CAST(json_extract(payload, '$.daily.precipitation_hours[' || i || ']') AS DOUBLE) AS rain_hours,
         TRY_CAST(json_extract(payload, '$.daily.relative_humidity_2m_mean[' || i || ']') AS DOUBLE) AS humidity_mean,
         TRY_CAST(json_extract(payload, CASE WHEN json_type(payload, '$.daily.wind_speed_10m_max') = 'ARRAY'
                  THEN '$.daily.wind_speed_10m_max[' ELSE '$.daily.windspeed_10m_max[' END || i || ']') AS DOUBLE) AS wind_max
  FROM we
),
wx AS (
  SELECT location_id, date, endpoint AS source, fetch_id, temp_max, temp_min, temp_mean, precip_mm, rain_mm, rain_hours, humidity_mean, wind_max FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, date
                                 ORDER BY CASE WHEN endpoint = 'archive' THEN 0 ELSE 1 END, fetched_at DESC, fetch_id DESC) AS rn
    FROM wdec WHERE date IS NOT NULL
  ) WHERE rn = 1
),
dc AS (
  SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n FROM arrivals
  WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia' GROUP BY ALL
), db AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM dc GROUP BY ALL),
ds AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM db),
series AS (SELECT ds.facility_id, ds.date, CAST(coalesce(dc.n, 0) AS BIGINT) AS arrivals FROM ds LEFT JOIN dc USING (facility_id, date)),
a AS (SELECT series.facility_id, series.date, temp_max, temp_min, temp_mean, precip_mm, rain_mm, rain_hours, humidity_mean, wind_max FROM series LEFT JOIN facilities f USING (facility_id)
      LEFT JOIN wx ON wx.location_id = f.location_id AND wx.date = series.date)
SELECT facility_id, date,
  coalesce(last_value(temp_max IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(temp_max IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temp_max,
  coalesce(last_value(temp_min IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(temp_min IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temp_min,
  coalesce(last_value(temp_mean IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(temp_mean IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temp_mean,
  coalesce(last_value(precip_mm IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(precip_mm IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS precip_mm,
  coalesce(last_value(rain_mm IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(rain_mm IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rain_mm,
  coalesce(last_value(rain_hours IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(rain_hours IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rain_hours,
  coalesce(last_value(humidity_mean IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(humidity_mean IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS humidity_mean,
  coalesce(last_value(wind_max IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wind_max IGNORE NULLS) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS wind_max
FROM a

-- Days of the feature rows with observed, forecast and no weather, per location.
WITH v AS (
  SELECT DISTINCT * FROM arrival_extracts
  WHERE encounter_id IS NOT NULL AND facility_id IS NOT NULL AND arrived_at IS NOT NULL
    AND arrived_at >= CAST(CAST(extracted_at AS DATE) - 7 AS TIMESTAMP) AND arrived_at < extracted_at
),
fst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY extracted_at) AS rn FROM v) WHERE rn = 1),
app AS (
  SELECT encounter_id, facility_id, arrived_at, specialty, arrival_hour, weekday, patient_age, arrival_mode, extracted_at AS loaded_at
  FROM fst WHERE encounter_id NOT IN (SELECT encounter_id FROM arrivals WHERE encounter_id IS NOT NULL)
),
h AS (SELECT facility_id, arrived_at, specialty FROM arrivals UNION ALL SELECT facility_id, arrived_at, specialty FROM app),
c AS (SELECT facility_id, CAST(arrived_at AS DATE) AS target_date, count(*) AS n FROM h
      WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia' GROUP BY ALL),
wp AS (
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
b AS (SELECT facility_id, min(target_date) AS lo, max(target_date) + 7 AS hi FROM c GROUP BY ALL),
d AS (
  SELECT DISTINCT f.location_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
  FROM b JOIN facilities f USING (facility_id)
),
j AS (
  SELECT d.*, source, source IS NOT NULL AND (temp_max IS NULL OR temp_min IS NULL OR temp_mean IS NULL OR precip_mm IS NULL
         OR rain_mm IS NULL OR rain_hours IS NULL OR humidity_mean IS NULL OR wind_max IS NULL) AS part
  FROM d LEFT JOIN wx USING (location_id, date)
)
SELECT location_id, count(*) AS days, count(*) FILTER (WHERE source = 'archive') AS archive_days,
       count(*) FILTER (WHERE source = 'forecast') AS forecast_days, count(*) FILTER (WHERE source IS NULL) AS missing_days,
       count(*) FILTER (WHERE part) AS partial_days,
       coalesce(list(date ORDER BY date) FILTER (WHERE source IS NULL OR part), []) AS incomplete_dates
FROM j GROUP BY ALL

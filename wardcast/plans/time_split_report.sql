-- Size, span and share of the chronological splits of complete feature rows per facility.
WITH yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(2022, 2028)),
ez AS (
  SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM yrs
), ez2 AS (
  SELECT y, a, c, b // 4 AS d, b % 4 AS e, (b - (b + 8) // 25 + 1) // 3 AS g, b FROM ez
), ez3 AS (
  SELECT y, a, (19 * a + b - d - g + 15) % 30 AS h, e, c // 4 AS ii, c % 4 AS k FROM ez2
), ez4 AS (
  SELECT y, a, h, (32 + 2 * e + 2 * ii - h - k) % 7 AS l FROM ez3
), easter AS (
  SELECT y, make_date(y, CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) // 31 AS INTEGER),
                     CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) % 31 + 1 AS INTEGER)) AS es FROM ez4
),
hol AS (
  SELECT DISTINCT CASE WHEN r.kind = 'fixed' THEN make_date(yrs.y, r.month, r.day)
                       ELSE CAST(easter.es + r.easter_offset * INTERVAL 1 DAY AS DATE) END AS holiday_date,
         r.holiday_name, yrs.y AS year, r.scope
  FROM holiday_rules r CROSS JOIN yrs JOIN easter USING (y)
  WHERE NOT r.optional AND (r.first_year IS NULL OR yrs.y >= r.first_year) AND (r.last_year IS NULL OR yrs.y <= r.last_year)
    AND (r.kind <> 'fixed' OR (r.month IS NOT NULL AND r.day IS NOT NULL))
),
hd AS (SELECT DISTINCT holiday_date FROM hol),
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
dc AS (
  SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n FROM arrivals
  WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia' GROUP BY ALL
), db AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM dc GROUP BY ALL),
ds AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM db),
series AS (SELECT ds.facility_id, ds.date, CAST(coalesce(dc.n, 0) AS BIGINT) AS arrivals FROM ds LEFT JOIN dc USING (facility_id, date)),
ext AS (
  SELECT facility_id, date, CAST(arrivals AS DOUBLE) AS arrivals FROM series
  UNION ALL SELECT facility_id, CAST(hi + CAST(k AS INTEGER) AS DATE), NULL FROM db CROSS JOIN range(1, 8) r(k)
),
vfm AS (
  SELECT ext.facility_id, ext.date, arrivals,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month,
         CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
         CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(quarter(date) AS INTEGER) AS quarter,
         CAST(isodow(date) = 1 AS INTEGER) AS is_monday, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
         CAST(day(date) <= 15 AS INTEGER) AS is_first_half_month,
         sin(2 * pi() * (isodow(date) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS weekday_cos,
         sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
         CASE WHEN date IN (SELECT holiday_date FROM hd) THEN 1 ELSE 0 END AS is_holiday,
         CASE WHEN CAST(date + 1 AS DATE) IN (SELECT holiday_date FROM hd) THEN 1 ELSE 0 END AS is_holiday_eve,
         CASE WHEN CAST(date - 1 AS DATE) IN (SELECT holiday_date FROM hd) THEN 1 ELSE 0 END AS is_after_holiday,
         CASE WHEN date BETWEEN DATE '2023-12-15' AND DATE '2024-04-15' THEN 1 ELSE 0 END AS flag_outbreak,
         CASE WHEN date >= DATE '2026-01-21' THEN 1 ELSE 0 END AS flag_specialty_retired,
         temp_max, temp_min, temp_mean, precip_mm, rain_mm, rain_hours, humidity_mean, wind_max,
         lag(arrivals, 1) OVER w AS lag_1d, lag(arrivals, 2) OVER w AS lag_2d, lag(arrivals, 7) OVER w AS lag_7d,
         lag(arrivals, 14) OVER w AS lag_14d,
         CASE WHEN count(arrivals) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(arrivals) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS past_mean_7d,
         CASE WHEN count(arrivals) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN avg(arrivals) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS past_mean_28d,
         CASE WHEN count(arrivals) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN stddev_samp(arrivals) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS past_std_7d
  FROM ext LEFT JOIN facilities f USING (facility_id)
  LEFT JOIN (SELECT location_id, date AS wdate, temp_max, temp_min, temp_mean, precip_mm, rain_mm, rain_hours, humidity_mean, wind_max FROM wx) wxx ON wxx.location_id = f.location_id AND wxx.wdate = ext.date
  WINDOW w AS (PARTITION BY ext.facility_id ORDER BY ext.date)
),
c AS (SELECT *, CASE WHEN date <= DATE '2025-12-31' THEN 'train' WHEN date <= DATE '2026-02-28' THEN 'validation' ELSE 'test' END AS split
      FROM vfm WHERE arrivals IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL AND weekday IS NOT NULL AND day_of_year IS NOT NULL AND iso_week IS NOT NULL AND quarter IS NOT NULL AND is_monday IS NOT NULL AND is_weekend IS NOT NULL AND is_first_half_month IS NOT NULL AND weekday_sin IS NOT NULL AND weekday_cos IS NOT NULL AND month_sin IS NOT NULL AND month_cos IS NOT NULL AND is_holiday IS NOT NULL AND is_holiday_eve IS NOT NULL AND is_after_holiday IS NOT NULL AND flag_outbreak IS NOT NULL AND flag_specialty_retired IS NOT NULL AND temp_max IS NOT NULL AND temp_min IS NOT NULL AND temp_mean IS NOT NULL AND precip_mm IS NOT NULL AND rain_mm IS NOT NULL AND rain_hours IS NOT NULL AND humidity_mean IS NOT NULL AND wind_max IS NOT NULL AND lag_1d IS NOT NULL AND lag_2d IS NOT NULL AND lag_7d IS NOT NULL AND lag_14d IS NOT NULL AND past_mean_7d IS NOT NULL AND past_mean_28d IS NOT NULL AND past_std_7d IS NOT NULL),
a AS (SELECT facility_id, split, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM c GROUP BY ALL)
SELECT facility_id, split, CAST(rows AS BIGINT) AS rows, first_date, last_date,
       CAST(round(CAST(rows AS DECIMAL(38, 10)) * 100 / sum(rows) OVER (PARTITION BY facility_id), 1) AS DOUBLE) AS share_pct
FROM a

-- Per-segment revenue features (26 shared plus own lags and past means) in long form.
WITH i AS (SELECT DISTINCT * FROM billing_items),
seg(encounter_type, segment) AS (VALUES ('Internado', 'inpatient'), ('Pronto socorro', 'er'), ('Atendimento Ambulatorial', 'outpatient'), ('Externo', 'external')),
b AS (SELECT facility_id, min(entry_date) AS lo, max(entry_date) AS hi FROM billing_items GROUP BY ALL),
pd AS (
  SELECT i.facility_id, seg.segment, i.entry_date AS date,
         coalesce(sum(amount), 0) AS total, count(DISTINCT encounter_id) AS encounters,
         coalesce(sum(amount) FILTER (WHERE starts_with(care_unit, 'UTI')), 0) AS icu_amount,
         count(DISTINCT encounter_id) FILTER (WHERE starts_with(care_unit, 'UTI')) AS icu_encounters,
         coalesce(sum(amount) FILTER (WHERE care_unit = 'Centro Cirúrgico'), 0) AS surgery_amount,
         coalesce(sum(amount) FILTER (WHERE care_unit = 'Hemodinâmica'), 0) AS hemodynamics_amount
  FROM i JOIN seg USING (encounter_type) GROUP BY ALL
),
ps AS (SELECT b.facility_id, seg.segment, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b CROSS JOIN seg),
panel AS (
  SELECT ps.facility_id, ps.segment, ps.date,
         CAST(coalesce(pd.total, 0) AS DECIMAL(28, 2)) AS total, CAST(coalesce(pd.encounters, 0) AS BIGINT) AS encounters,
         CAST(coalesce(pd.icu_amount, 0) AS DECIMAL(28, 2)) AS icu_amount, CAST(coalesce(pd.icu_encounters, 0) AS BIGINT) AS icu_encounters,
         CAST(coalesce(pd.surgery_amount, 0) AS DECIMAL(28, 2)) AS surgery_amount,
         CAST(coalesce(pd.hemodynamics_amount, 0) AS DECIMAL(28, 2)) AS hemodynamics_amount
  FROM ps LEFT JOIN pd USING (facility_id, segment, date)
),
yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(2022, 2028)),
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
x AS (
  SELECT facility_id, segment, date, CAST(total AS DOUBLE) AS target,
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
         CASE WHEN date >= DATE '2026-01-21' THEN 1 ELSE 0 END AS flag_specialty_retired,
         temp_max, temp_min, temp_mean, precip_mm, rain_mm, rain_hours, humidity_mean, wind_max,
         lag(CAST(encounters AS DOUBLE), 1) OVER (PARTITION BY facility_id, segment ORDER BY date) AS encounters_lag_1d,
         lag(CAST(encounters AS DOUBLE), 7) OVER (PARTITION BY facility_id, segment ORDER BY date) AS encounters_lag_7d,
         CASE WHEN count(encounters) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(CAST(encounters AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS encounters_mean_7d,
         lag(CAST(hemodynamics_amount AS DOUBLE), 7) OVER (PARTITION BY facility_id, segment ORDER BY date) AS hemodynamics_amount_lag_7d,
         CASE WHEN count(hemodynamics_amount) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(CAST(hemodynamics_amount AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS hemodynamics_amount_mean_7d,
         lag(CAST(icu_amount AS DOUBLE), 1) OVER (PARTITION BY facility_id, segment ORDER BY date) AS icu_amount_lag_1d,
         lag(CAST(icu_amount AS DOUBLE), 7) OVER (PARTITION BY facility_id, segment ORDER BY date) AS icu_amount_lag_7d,
         lag(CAST(icu_amount AS DOUBLE), 14) OVER (PARTITION BY facility_id, segment ORDER BY date) AS icu_amount_lag_14d,
         CASE WHEN count(icu_amount) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(CAST(icu_amount AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS icu_amount_mean_7d,
         CASE WHEN count(icu_amount) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN avg(CAST(icu_amount AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS icu_amount_mean_14d,
         lag(CAST(icu_encounters AS DOUBLE), 1) OVER (PARTITION BY facility_id, segment ORDER BY date) AS icu_encounters_lag_1d,
         lag(CAST(icu_encounters AS DOUBLE), 7) OVER (PARTITION BY facility_id, segment ORDER BY date) AS icu_encounters_lag_7d,
         CASE WHEN count(icu_encounters) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(CAST(icu_encounters AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS icu_encounters_mean_7d,
         lag(CAST(surgery_amount AS DOUBLE), 1) OVER (PARTITION BY facility_id, segment ORDER BY date) AS surgery_amount_lag_1d,
         lag(CAST(surgery_amount AS DOUBLE), 7) OVER (PARTITION BY facility_id, segment ORDER BY date) AS surgery_amount_lag_7d,
         CASE WHEN count(surgery_amount) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(CAST(surgery_amount AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS surgery_amount_mean_7d,
         lag(CAST(total AS DOUBLE), 1) OVER (PARTITION BY facility_id, segment ORDER BY date) AS total_lag_1d,
         lag(CAST(total AS DOUBLE), 2) OVER (PARTITION BY facility_id, segment ORDER BY date) AS total_lag_2d,
         lag(CAST(total AS DOUBLE), 7) OVER (PARTITION BY facility_id, segment ORDER BY date) AS total_lag_7d,
         lag(CAST(total AS DOUBLE), 14) OVER (PARTITION BY facility_id, segment ORDER BY date) AS total_lag_14d,
         lag(CAST(total AS DOUBLE), 21) OVER (PARTITION BY facility_id, segment ORDER BY date) AS total_lag_21d,
         CASE WHEN count(total) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(CAST(total AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS total_mean_7d,
         CASE WHEN count(total) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN avg(CAST(total AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS total_mean_14d,
         CASE WHEN count(total) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN avg(CAST(total AS DOUBLE)) OVER (PARTITION BY facility_id, segment ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS total_mean_28d
  FROM (SELECT panel.*, wx.temp_max, wx.temp_min, wx.temp_mean, wx.precip_mm, wx.rain_mm, wx.rain_hours, wx.humidity_mean, wx.wind_max FROM panel LEFT JOIN facilities f ON f.facility_id = panel.facility_id
        LEFT JOIN wx ON wx.location_id = f.location_id AND wx.date = panel.date) p
),
y AS (SELECT * FROM x WHERE segment <> 'outpatient' OR target > 0),
z AS (
  SELECT facility_id, segment, date, target, unnest([{'feature': 'year', 'value': CAST(year AS DOUBLE)}, {'feature': 'month', 'value': CAST(month AS DOUBLE)}, {'feature': 'day_of_month', 'value': CAST(day_of_month AS DOUBLE)}, {'feature': 'weekday', 'value': CAST(weekday AS DOUBLE)}, {'feature': 'day_of_year', 'value': CAST(day_of_year AS DOUBLE)}, {'feature': 'iso_week', 'value': CAST(iso_week AS DOUBLE)}, {'feature': 'quarter', 'value': CAST(quarter AS DOUBLE)}, {'feature': 'is_monday', 'value': CAST(is_monday AS DOUBLE)}, {'feature': 'is_weekend', 'value': CAST(is_weekend AS DOUBLE)}, {'feature': 'is_first_half_month', 'value': CAST(is_first_half_month AS DOUBLE)}, {'feature': 'weekday_sin', 'value': CAST(weekday_sin AS DOUBLE)}, {'feature': 'weekday_cos', 'value': CAST(weekday_cos AS DOUBLE)}, {'feature': 'month_sin', 'value': CAST(month_sin AS DOUBLE)}, {'feature': 'month_cos', 'value': CAST(month_cos AS DOUBLE)}, {'feature': 'is_holiday', 'value': CAST(is_holiday AS DOUBLE)}, {'feature': 'is_holiday_eve', 'value': CAST(is_holiday_eve AS DOUBLE)}, {'feature': 'is_after_holiday', 'value': CAST(is_after_holiday AS DOUBLE)}, {'feature': 'flag_specialty_retired', 'value': CAST(flag_specialty_retired AS DOUBLE)}, {'feature': 'temp_max', 'value': CAST(temp_max AS DOUBLE)}, {'feature': 'temp_min', 'value': CAST(temp_min AS DOUBLE)}, {'feature': 'temp_mean', 'value': CAST(temp_mean AS DOUBLE)}, {'feature': 'precip_mm', 'value': CAST(precip_mm AS DOUBLE)}, {'feature': 'rain_mm', 'value': CAST(rain_mm AS DOUBLE)}, {'feature': 'rain_hours', 'value': CAST(rain_hours AS DOUBLE)}, {'feature': 'humidity_mean', 'value': CAST(humidity_mean AS DOUBLE)}, {'feature': 'wind_max', 'value': CAST(wind_max AS DOUBLE)}, {'feature': 'total_lag_1d', 'value': CAST(total_lag_1d AS DOUBLE)}, {'feature': 'total_lag_7d', 'value': CAST(total_lag_7d AS DOUBLE)}, {'feature': 'total_mean_7d', 'value': CAST(total_mean_7d AS DOUBLE)}, {'feature': 'icu_amount_lag_1d', 'value': CAST(icu_amount_lag_1d AS DOUBLE)}, {'feature': 'icu_amount_lag_7d', 'value': CAST(icu_amount_lag_7d AS DOUBLE)}, {'feature': 'icu_amount_lag_14d', 'value': CAST(icu_amount_lag_14d AS DOUBLE)}, {'feature': 'icu_amount_mean_7d', 'value': CAST(icu_amount_mean_7d AS DOUBLE)}, {'feature': 'icu_amount_mean_14d', 'value': CAST(icu_amount_mean_14d AS DOUBLE)}, {'feature': 'icu_encounters_lag_1d', 'value': CAST(icu_encounters_lag_1d AS DOUBLE)}, {'feature': 'icu_encounters_lag_7d', 'value': CAST(icu_encounters_lag_7d AS DOUBLE)}, {'feature': 'icu_encounters_mean_7d', 'value': CAST(icu_encounters_mean_7d AS DOUBLE)}, {'feature': 'surgery_amount_lag_1d', 'value': CAST(surgery_amount_lag_1d AS DOUBLE)}, {'feature': 'surgery_amount_lag_7d', 'value': CAST(surgery_amount_lag_7d AS DOUBLE)}, {'feature': 'surgery_amount_mean_7d', 'value': CAST(surgery_amount_mean_7d AS DOUBLE)}, {'feature': 'hemodynamics_amount_lag_7d', 'value': CAST(hemodynamics_amount_lag_7d AS DOUBLE)}, {'feature': 'hemodynamics_amount_mean_7d', 'value': CAST(hemodynamics_amount_mean_7d AS DOUBLE)}]) AS f FROM y WHERE segment = 'inpatient'
  UNION ALL SELECT facility_id, segment, date, target, unnest([{'feature': 'year', 'value': CAST(year AS DOUBLE)}, {'feature': 'month', 'value': CAST(month AS DOUBLE)}, {'feature': 'day_of_month', 'value': CAST(day_of_month AS DOUBLE)}, {'feature': 'weekday', 'value': CAST(weekday AS DOUBLE)}, {'feature': 'day_of_year', 'value': CAST(day_of_year AS DOUBLE)}, {'feature': 'iso_week', 'value': CAST(iso_week AS DOUBLE)}, {'feature': 'quarter', 'value': CAST(quarter AS DOUBLE)}, {'feature': 'is_monday', 'value': CAST(is_monday AS DOUBLE)}, {'feature': 'is_weekend', 'value': CAST(is_weekend AS DOUBLE)}, {'feature': 'is_first_half_month', 'value': CAST(is_first_half_month AS DOUBLE)}, {'feature': 'weekday_sin', 'value': CAST(weekday_sin AS DOUBLE)}, {'feature': 'weekday_cos', 'value': CAST(weekday_cos AS DOUBLE)}, {'feature': 'month_sin', 'value': CAST(month_sin AS DOUBLE)}, {'feature': 'month_cos', 'value': CAST(month_cos AS DOUBLE)}, {'feature': 'is_holiday', 'value': CAST(is_holiday AS DOUBLE)}, {'feature': 'is_holiday_eve', 'value': CAST(is_holiday_eve AS DOUBLE)}, {'feature': 'is_after_holiday', 'value': CAST(is_after_holiday AS DOUBLE)}, {'feature': 'flag_specialty_retired', 'value': CAST(flag_specialty_retired AS DOUBLE)}, {'feature': 'temp_max', 'value': CAST(temp_max AS DOUBLE)}, {'feature': 'temp_min', 'value': CAST(temp_min AS DOUBLE)}, {'feature': 'temp_mean', 'value': CAST(temp_mean AS DOUBLE)}, {'feature': 'precip_mm', 'value': CAST(precip_mm AS DOUBLE)}, {'feature': 'rain_mm', 'value': CAST(rain_mm AS DOUBLE)}, {'feature': 'rain_hours', 'value': CAST(rain_hours AS DOUBLE)}, {'feature': 'humidity_mean', 'value': CAST(humidity_mean AS DOUBLE)}, {'feature': 'wind_max', 'value': CAST(wind_max AS DOUBLE)}, {'feature': 'total_lag_1d', 'value': CAST(total_lag_1d AS DOUBLE)}, {'feature': 'total_lag_2d', 'value': CAST(total_lag_2d AS DOUBLE)}, {'feature': 'total_lag_7d', 'value': CAST(total_lag_7d AS DOUBLE)}, {'feature': 'total_lag_14d', 'value': CAST(total_lag_14d AS DOUBLE)}, {'feature': 'total_lag_21d', 'value': CAST(total_lag_21d AS DOUBLE)}, {'feature': 'total_mean_7d', 'value': CAST(total_mean_7d AS DOUBLE)}, {'feature': 'total_mean_14d', 'value': CAST(total_mean_14d AS DOUBLE)}, {'feature': 'total_mean_28d', 'value': CAST(total_mean_28d AS DOUBLE)}, {'feature': 'encounters_lag_1d', 'value': CAST(encounters_lag_1d AS DOUBLE)}, {'feature': 'encounters_lag_7d', 'value': CAST(encounters_lag_7d AS DOUBLE)}, {'feature': 'encounters_mean_7d', 'value': CAST(encounters_mean_7d AS DOUBLE)}]) AS f FROM y WHERE segment = 'er'
  UNION ALL SELECT facility_id, segment, date, target, unnest([{'feature': 'year', 'value': CAST(year AS DOUBLE)}, {'feature': 'month', 'value': CAST(month AS DOUBLE)}, {'feature': 'day_of_month', 'value': CAST(day_of_month AS DOUBLE)}, {'feature': 'weekday', 'value': CAST(weekday AS DOUBLE)}, {'feature': 'day_of_year', 'value': CAST(day_of_year AS DOUBLE)}, {'feature': 'iso_week', 'value': CAST(iso_week AS DOUBLE)}, {'feature': 'quarter', 'value': CAST(quarter AS DOUBLE)}, {'feature': 'is_monday', 'value': CAST(is_monday AS DOUBLE)}, {'feature': 'is_weekend', 'value': CAST(is_weekend AS DOUBLE)}, {'feature': 'is_first_half_month', 'value': CAST(is_first_half_month AS DOUBLE)}, {'feature': 'weekday_sin', 'value': CAST(weekday_sin AS DOUBLE)}, {'feature': 'weekday_cos', 'value': CAST(weekday_cos AS DOUBLE)}, {'feature': 'month_sin', 'value': CAST(month_sin AS DOUBLE)}, {'feature': 'month_cos', 'value': CAST(month_cos AS DOUBLE)}, {'feature': 'is_holiday', 'value': CAST(is_holiday AS DOUBLE)}, {'feature': 'is_holiday_eve', 'value': CAST(is_holiday_eve AS DOUBLE)}, {'feature': 'is_after_holiday', 'value': CAST(is_after_holiday AS DOUBLE)}, {'feature': 'flag_specialty_retired', 'value': CAST(flag_specialty_retired AS DOUBLE)}, {'feature': 'temp_max', 'value': CAST(temp_max AS DOUBLE)}, {'feature': 'temp_min', 'value': CAST(temp_min AS DOUBLE)}, {'feature': 'temp_mean', 'value': CAST(temp_mean AS DOUBLE)}, {'feature': 'precip_mm', 'value': CAST(precip_mm AS DOUBLE)}, {'feature': 'rain_mm', 'value': CAST(rain_mm AS DOUBLE)}, {'feature': 'rain_hours', 'value': CAST(rain_hours AS DOUBLE)}, {'feature': 'humidity_mean', 'value': CAST(humidity_mean AS DOUBLE)}, {'feature': 'wind_max', 'value': CAST(wind_max AS DOUBLE)}, {'feature': 'total_lag_7d', 'value': CAST(total_lag_7d AS DOUBLE)}, {'feature': 'total_lag_14d', 'value': CAST(total_lag_14d AS DOUBLE)}, {'feature': 'total_mean_7d', 'value': CAST(total_mean_7d AS DOUBLE)}, {'feature': 'encounters_lag_7d', 'value': CAST(encounters_lag_7d AS DOUBLE)}]) AS f FROM y WHERE segment = 'outpatient'
  UNION ALL SELECT facility_id, segment, date, target, unnest([{'feature': 'year', 'value': CAST(year AS DOUBLE)}, {'feature': 'month', 'value': CAST(month AS DOUBLE)}, {'feature': 'day_of_month', 'value': CAST(day_of_month AS DOUBLE)}, {'feature': 'weekday', 'value': CAST(weekday AS DOUBLE)}, {'feature': 'day_of_year', 'value': CAST(day_of_year AS DOUBLE)}, {'feature': 'iso_week', 'value': CAST(iso_week AS DOUBLE)}, {'feature': 'quarter', 'value': CAST(quarter AS DOUBLE)}, {'feature': 'is_monday', 'value': CAST(is_monday AS DOUBLE)}, {'feature': 'is_weekend', 'value': CAST(is_weekend AS DOUBLE)}, {'feature': 'is_first_half_month', 'value': CAST(is_first_half_month AS DOUBLE)}, {'feature': 'weekday_sin', 'value': CAST(weekday_sin AS DOUBLE)}, {'feature': 'weekday_cos', 'value': CAST(weekday_cos AS DOUBLE)}, {'feature': 'month_sin', 'value': CAST(month_sin AS DOUBLE)}, {'feature': 'month_cos', 'value': CAST(month_cos AS DOUBLE)}, {'feature': 'is_holiday', 'value': CAST(is_holiday AS DOUBLE)}, {'feature': 'is_holiday_eve', 'value': CAST(is_holiday_eve AS DOUBLE)}, {'feature': 'is_after_holiday', 'value': CAST(is_after_holiday AS DOUBLE)}, {'feature': 'flag_specialty_retired', 'value': CAST(flag_specialty_retired AS DOUBLE)}, {'feature': 'temp_max', 'value': CAST(temp_max AS DOUBLE)}, {'feature': 'temp_min', 'value': CAST(temp_min AS DOUBLE)}, {'feature': 'temp_mean', 'value': CAST(temp_mean AS DOUBLE)}, {'feature': 'precip_mm', 'value': CAST(precip_mm AS DOUBLE)}, {'feature': 'rain_mm', 'value': CAST(rain_mm AS DOUBLE)}, {'feature': 'rain_hours', 'value': CAST(rain_hours AS DOUBLE)}, {'feature': 'humidity_mean', 'value': CAST(humidity_mean AS DOUBLE)}, {'feature': 'wind_max', 'value': CAST(wind_max AS DOUBLE)}, {'feature': 'total_lag_1d', 'value': CAST(total_lag_1d AS DOUBLE)}, {'feature': 'total_lag_7d', 'value': CAST(total_lag_7d AS DOUBLE)}, {'feature': 'total_lag_14d', 'value': CAST(total_lag_14d AS DOUBLE)}, {'feature': 'total_mean_7d', 'value': CAST(total_mean_7d AS DOUBLE)}]) AS f FROM y WHERE segment = 'external'
)
SELECT facility_id, segment, date, target, f.feature AS feature, f.value AS value FROM z

-- Pairwise-complete Pearson correlations between daily arrivals and the eight weather measures.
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
ac AS (SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n FROM arrivals
       WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' GROUP BY ALL),
ac2 AS (SELECT ac.* FROM ac JOIN (SELECT facility_id, max(date) AS hi FROM ac GROUP BY ALL) m USING (facility_id) WHERE ac.date < m.hi),
eb AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM ac2 GROUP BY ALL),
es AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM eb),
enr AS (
  SELECT es.facility_id, es.date, CAST(ac2.n AS BIGINT) AS arrivals,
         CASE WHEN es.date BETWEEN DATE '2023-12-15' AND DATE '2024-04-15' THEN 1 ELSE 0 END AS flag_outbreak,
         CASE WHEN es.date IN (SELECT holiday_date FROM hd) THEN 1 ELSE 0 END AS is_holiday,
         CASE WHEN CAST(es.date + 1 AS DATE) IN (SELECT holiday_date FROM hd) THEN 1 ELSE 0 END AS is_holiday_eve,
         CASE WHEN CAST(es.date - 1 AS DATE) IN (SELECT holiday_date FROM hd) THEN 1 ELSE 0 END AS is_after_holiday,
         wx.temp_max, wx.temp_min, wx.temp_mean, wx.precip_mm, wx.rain_mm, wx.rain_hours, wx.humidity_mean, wx.wind_max, wx.source AS weather_source
  FROM es LEFT JOIN ac2 USING (facility_id, date) LEFT JOIN facilities f ON f.facility_id = es.facility_id
  LEFT JOIN wx ON wx.location_id = f.location_id AND wx.date = es.date
)
SELECT facility_id, 'arrivals' AS var_a, 'temp_max' AS var_b, CAST(count(*) FILTER (WHERE arrivals IS NOT NULL AND temp_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE arrivals IS NOT NULL AND temp_max IS NOT NULL) >= 2 AND var_pop(CAST(arrivals AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND temp_max IS NOT NULL) > 0 AND var_pop(CAST(temp_max AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND temp_max IS NOT NULL) > 0 THEN corr(CAST(arrivals AS DOUBLE), CAST(temp_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'arrivals' AS var_a, 'temp_min' AS var_b, CAST(count(*) FILTER (WHERE arrivals IS NOT NULL AND temp_min IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE arrivals IS NOT NULL AND temp_min IS NOT NULL) >= 2 AND var_pop(CAST(arrivals AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND temp_min IS NOT NULL) > 0 AND var_pop(CAST(temp_min AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND temp_min IS NOT NULL) > 0 THEN corr(CAST(arrivals AS DOUBLE), CAST(temp_min AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'arrivals' AS var_a, 'temp_mean' AS var_b, CAST(count(*) FILTER (WHERE arrivals IS NOT NULL AND temp_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE arrivals IS NOT NULL AND temp_mean IS NOT NULL) >= 2 AND var_pop(CAST(arrivals AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND temp_mean IS NOT NULL) > 0 AND var_pop(CAST(temp_mean AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND temp_mean IS NOT NULL) > 0 THEN corr(CAST(arrivals AS DOUBLE), CAST(temp_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'arrivals' AS var_a, 'precip_mm' AS var_b, CAST(count(*) FILTER (WHERE arrivals IS NOT NULL AND precip_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE arrivals IS NOT NULL AND precip_mm IS NOT NULL) >= 2 AND var_pop(CAST(arrivals AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND precip_mm IS NOT NULL) > 0 AND var_pop(CAST(precip_mm AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND precip_mm IS NOT NULL) > 0 THEN corr(CAST(arrivals AS DOUBLE), CAST(precip_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'arrivals' AS var_a, 'rain_mm' AS var_b, CAST(count(*) FILTER (WHERE arrivals IS NOT NULL AND rain_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE arrivals IS NOT NULL AND rain_mm IS NOT NULL) >= 2 AND var_pop(CAST(arrivals AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND rain_mm IS NOT NULL) > 0 AND var_pop(CAST(rain_mm AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND rain_mm IS NOT NULL) > 0 THEN corr(CAST(arrivals AS DOUBLE), CAST(rain_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'arrivals' AS var_a, 'rain_hours' AS var_b, CAST(count(*) FILTER (WHERE arrivals IS NOT NULL AND rain_hours IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE arrivals IS NOT NULL AND rain_hours IS NOT NULL) >= 2 AND var_pop(CAST(arrivals AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND rain_hours IS NOT NULL) > 0 AND var_pop(CAST(rain_hours AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND rain_hours IS NOT NULL) > 0 THEN corr(CAST(arrivals AS DOUBLE), CAST(rain_hours AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'arrivals' AS var_a, 'humidity_mean' AS var_b, CAST(count(*) FILTER (WHERE arrivals IS NOT NULL AND humidity_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE arrivals IS NOT NULL AND humidity_mean IS NOT NULL) >= 2 AND var_pop(CAST(arrivals AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND humidity_mean IS NOT NULL) > 0 AND var_pop(CAST(humidity_mean AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND humidity_mean IS NOT NULL) > 0 THEN corr(CAST(arrivals AS DOUBLE), CAST(humidity_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'arrivals' AS var_a, 'wind_max' AS var_b, CAST(count(*) FILTER (WHERE arrivals IS NOT NULL AND wind_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE arrivals IS NOT NULL AND wind_max IS NOT NULL) >= 2 AND var_pop(CAST(arrivals AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND wind_max IS NOT NULL) > 0 AND var_pop(CAST(wind_max AS DOUBLE)) FILTER (WHERE arrivals IS NOT NULL AND wind_max IS NOT NULL) > 0 THEN corr(CAST(arrivals AS DOUBLE), CAST(wind_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_max' AS var_a, 'temp_min' AS var_b, CAST(count(*) FILTER (WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL) >= 2 AND var_pop(CAST(temp_max AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL) > 0 AND var_pop(CAST(temp_min AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL) > 0 THEN corr(CAST(temp_max AS DOUBLE), CAST(temp_min AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_max' AS var_a, 'temp_mean' AS var_b, CAST(count(*) FILTER (WHERE temp_max IS NOT NULL AND temp_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_max IS NOT NULL AND temp_mean IS NOT NULL) >= 2 AND var_pop(CAST(temp_max AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND temp_mean IS NOT NULL) > 0 AND var_pop(CAST(temp_mean AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND temp_mean IS NOT NULL) > 0 THEN corr(CAST(temp_max AS DOUBLE), CAST(temp_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_max' AS var_a, 'precip_mm' AS var_b, CAST(count(*) FILTER (WHERE temp_max IS NOT NULL AND precip_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_max IS NOT NULL AND precip_mm IS NOT NULL) >= 2 AND var_pop(CAST(temp_max AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND precip_mm IS NOT NULL) > 0 AND var_pop(CAST(precip_mm AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND precip_mm IS NOT NULL) > 0 THEN corr(CAST(temp_max AS DOUBLE), CAST(precip_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_max' AS var_a, 'rain_mm' AS var_b, CAST(count(*) FILTER (WHERE temp_max IS NOT NULL AND rain_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_max IS NOT NULL AND rain_mm IS NOT NULL) >= 2 AND var_pop(CAST(temp_max AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND rain_mm IS NOT NULL) > 0 AND var_pop(CAST(rain_mm AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND rain_mm IS NOT NULL) > 0 THEN corr(CAST(temp_max AS DOUBLE), CAST(rain_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_max' AS var_a, 'rain_hours' AS var_b, CAST(count(*) FILTER (WHERE temp_max IS NOT NULL AND rain_hours IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_max IS NOT NULL AND rain_hours IS NOT NULL) >= 2 AND var_pop(CAST(temp_max AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND rain_hours IS NOT NULL) > 0 AND var_pop(CAST(rain_hours AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND rain_hours IS NOT NULL) > 0 THEN corr(CAST(temp_max AS DOUBLE), CAST(rain_hours AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_max' AS var_a, 'humidity_mean' AS var_b, CAST(count(*) FILTER (WHERE temp_max IS NOT NULL AND humidity_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_max IS NOT NULL AND humidity_mean IS NOT NULL) >= 2 AND var_pop(CAST(temp_max AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND humidity_mean IS NOT NULL) > 0 AND var_pop(CAST(humidity_mean AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND humidity_mean IS NOT NULL) > 0 THEN corr(CAST(temp_max AS DOUBLE), CAST(humidity_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_max' AS var_a, 'wind_max' AS var_b, CAST(count(*) FILTER (WHERE temp_max IS NOT NULL AND wind_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_max IS NOT NULL AND wind_max IS NOT NULL) >= 2 AND var_pop(CAST(temp_max AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND wind_max IS NOT NULL) > 0 AND var_pop(CAST(wind_max AS DOUBLE)) FILTER (WHERE temp_max IS NOT NULL AND wind_max IS NOT NULL) > 0 THEN corr(CAST(temp_max AS DOUBLE), CAST(wind_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_min' AS var_a, 'temp_mean' AS var_b, CAST(count(*) FILTER (WHERE temp_min IS NOT NULL AND temp_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_min IS NOT NULL AND temp_mean IS NOT NULL) >= 2 AND var_pop(CAST(temp_min AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND temp_mean IS NOT NULL) > 0 AND var_pop(CAST(temp_mean AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND temp_mean IS NOT NULL) > 0 THEN corr(CAST(temp_min AS DOUBLE), CAST(temp_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_min' AS var_a, 'precip_mm' AS var_b, CAST(count(*) FILTER (WHERE temp_min IS NOT NULL AND precip_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_min IS NOT NULL AND precip_mm IS NOT NULL) >= 2 AND var_pop(CAST(temp_min AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND precip_mm IS NOT NULL) > 0 AND var_pop(CAST(precip_mm AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND precip_mm IS NOT NULL) > 0 THEN corr(CAST(temp_min AS DOUBLE), CAST(precip_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_min' AS var_a, 'rain_mm' AS var_b, CAST(count(*) FILTER (WHERE temp_min IS NOT NULL AND rain_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_min IS NOT NULL AND rain_mm IS NOT NULL) >= 2 AND var_pop(CAST(temp_min AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND rain_mm IS NOT NULL) > 0 AND var_pop(CAST(rain_mm AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND rain_mm IS NOT NULL) > 0 THEN corr(CAST(temp_min AS DOUBLE), CAST(rain_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_min' AS var_a, 'rain_hours' AS var_b, CAST(count(*) FILTER (WHERE temp_min IS NOT NULL AND rain_hours IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_min IS NOT NULL AND rain_hours IS NOT NULL) >= 2 AND var_pop(CAST(temp_min AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND rain_hours IS NOT NULL) > 0 AND var_pop(CAST(rain_hours AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND rain_hours IS NOT NULL) > 0 THEN corr(CAST(temp_min AS DOUBLE), CAST(rain_hours AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_min' AS var_a, 'humidity_mean' AS var_b, CAST(count(*) FILTER (WHERE temp_min IS NOT NULL AND humidity_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_min IS NOT NULL AND humidity_mean IS NOT NULL) >= 2 AND var_pop(CAST(temp_min AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND humidity_mean IS NOT NULL) > 0 AND var_pop(CAST(humidity_mean AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND humidity_mean IS NOT NULL) > 0 THEN corr(CAST(temp_min AS DOUBLE), CAST(humidity_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_min' AS var_a, 'wind_max' AS var_b, CAST(count(*) FILTER (WHERE temp_min IS NOT NULL AND wind_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_min IS NOT NULL AND wind_max IS NOT NULL) >= 2 AND var_pop(CAST(temp_min AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND wind_max IS NOT NULL) > 0 AND var_pop(CAST(wind_max AS DOUBLE)) FILTER (WHERE temp_min IS NOT NULL AND wind_max IS NOT NULL) > 0 THEN corr(CAST(temp_min AS DOUBLE), CAST(wind_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_mean' AS var_a, 'precip_mm' AS var_b, CAST(count(*) FILTER (WHERE temp_mean IS NOT NULL AND precip_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_mean IS NOT NULL AND precip_mm IS NOT NULL) >= 2 AND var_pop(CAST(temp_mean AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND precip_mm IS NOT NULL) > 0 AND var_pop(CAST(precip_mm AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND precip_mm IS NOT NULL) > 0 THEN corr(CAST(temp_mean AS DOUBLE), CAST(precip_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_mean' AS var_a, 'rain_mm' AS var_b, CAST(count(*) FILTER (WHERE temp_mean IS NOT NULL AND rain_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_mean IS NOT NULL AND rain_mm IS NOT NULL) >= 2 AND var_pop(CAST(temp_mean AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND rain_mm IS NOT NULL) > 0 AND var_pop(CAST(rain_mm AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND rain_mm IS NOT NULL) > 0 THEN corr(CAST(temp_mean AS DOUBLE), CAST(rain_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_mean' AS var_a, 'rain_hours' AS var_b, CAST(count(*) FILTER (WHERE temp_mean IS NOT NULL AND rain_hours IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_mean IS NOT NULL AND rain_hours IS NOT NULL) >= 2 AND var_pop(CAST(temp_mean AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND rain_hours IS NOT NULL) > 0 AND var_pop(CAST(rain_hours AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND rain_hours IS NOT NULL) > 0 THEN corr(CAST(temp_mean AS DOUBLE), CAST(rain_hours AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_mean' AS var_a, 'humidity_mean' AS var_b, CAST(count(*) FILTER (WHERE temp_mean IS NOT NULL AND humidity_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_mean IS NOT NULL AND humidity_mean IS NOT NULL) >= 2 AND var_pop(CAST(temp_mean AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND humidity_mean IS NOT NULL) > 0 AND var_pop(CAST(humidity_mean AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND humidity_mean IS NOT NULL) > 0 THEN corr(CAST(temp_mean AS DOUBLE), CAST(humidity_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'temp_mean' AS var_a, 'wind_max' AS var_b, CAST(count(*) FILTER (WHERE temp_mean IS NOT NULL AND wind_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE temp_mean IS NOT NULL AND wind_max IS NOT NULL) >= 2 AND var_pop(CAST(temp_mean AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND wind_max IS NOT NULL) > 0 AND var_pop(CAST(wind_max AS DOUBLE)) FILTER (WHERE temp_mean IS NOT NULL AND wind_max IS NOT NULL) > 0 THEN corr(CAST(temp_mean AS DOUBLE), CAST(wind_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'precip_mm' AS var_a, 'rain_mm' AS var_b, CAST(count(*) FILTER (WHERE precip_mm IS NOT NULL AND rain_mm IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE precip_mm IS NOT NULL AND rain_mm IS NOT NULL) >= 2 AND var_pop(CAST(precip_mm AS DOUBLE)) FILTER (WHERE precip_mm IS NOT NULL AND rain_mm IS NOT NULL) > 0 AND var_pop(CAST(rain_mm AS DOUBLE)) FILTER (WHERE precip_mm IS NOT NULL AND rain_mm IS NOT NULL) > 0 THEN corr(CAST(precip_mm AS DOUBLE), CAST(rain_mm AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'precip_mm' AS var_a, 'rain_hours' AS var_b, CAST(count(*) FILTER (WHERE precip_mm IS NOT NULL AND rain_hours IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE precip_mm IS NOT NULL AND rain_hours IS NOT NULL) >= 2 AND var_pop(CAST(precip_mm AS DOUBLE)) FILTER (WHERE precip_mm IS NOT NULL AND rain_hours IS NOT NULL) > 0 AND var_pop(CAST(rain_hours AS DOUBLE)) FILTER (WHERE precip_mm IS NOT NULL AND rain_hours IS NOT NULL) > 0 THEN corr(CAST(precip_mm AS DOUBLE), CAST(rain_hours AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'precip_mm' AS var_a, 'humidity_mean' AS var_b, CAST(count(*) FILTER (WHERE precip_mm IS NOT NULL AND humidity_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE precip_mm IS NOT NULL AND humidity_mean IS NOT NULL) >= 2 AND var_pop(CAST(precip_mm AS DOUBLE)) FILTER (WHERE precip_mm IS NOT NULL AND humidity_mean IS NOT NULL) > 0 AND var_pop(CAST(humidity_mean AS DOUBLE)) FILTER (WHERE precip_mm IS NOT NULL AND humidity_mean IS NOT NULL) > 0 THEN corr(CAST(precip_mm AS DOUBLE), CAST(humidity_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'precip_mm' AS var_a, 'wind_max' AS var_b, CAST(count(*) FILTER (WHERE precip_mm IS NOT NULL AND wind_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE precip_mm IS NOT NULL AND wind_max IS NOT NULL) >= 2 AND var_pop(CAST(precip_mm AS DOUBLE)) FILTER (WHERE precip_mm IS NOT NULL AND wind_max IS NOT NULL) > 0 AND var_pop(CAST(wind_max AS DOUBLE)) FILTER (WHERE precip_mm IS NOT NULL AND wind_max IS NOT NULL) > 0 THEN corr(CAST(precip_mm AS DOUBLE), CAST(wind_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'rain_mm' AS var_a, 'rain_hours' AS var_b, CAST(count(*) FILTER (WHERE rain_mm IS NOT NULL AND rain_hours IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rain_mm IS NOT NULL AND rain_hours IS NOT NULL) >= 2 AND var_pop(CAST(rain_mm AS DOUBLE)) FILTER (WHERE rain_mm IS NOT NULL AND rain_hours IS NOT NULL) > 0 AND var_pop(CAST(rain_hours AS DOUBLE)) FILTER (WHERE rain_mm IS NOT NULL AND rain_hours IS NOT NULL) > 0 THEN corr(CAST(rain_mm AS DOUBLE), CAST(rain_hours AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'rain_mm' AS var_a, 'humidity_mean' AS var_b, CAST(count(*) FILTER (WHERE rain_mm IS NOT NULL AND humidity_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rain_mm IS NOT NULL AND humidity_mean IS NOT NULL) >= 2 AND var_pop(CAST(rain_mm AS DOUBLE)) FILTER (WHERE rain_mm IS NOT NULL AND humidity_mean IS NOT NULL) > 0 AND var_pop(CAST(humidity_mean AS DOUBLE)) FILTER (WHERE rain_mm IS NOT NULL AND humidity_mean IS NOT NULL) > 0 THEN corr(CAST(rain_mm AS DOUBLE), CAST(humidity_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'rain_mm' AS var_a, 'wind_max' AS var_b, CAST(count(*) FILTER (WHERE rain_mm IS NOT NULL AND wind_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rain_mm IS NOT NULL AND wind_max IS NOT NULL) >= 2 AND var_pop(CAST(rain_mm AS DOUBLE)) FILTER (WHERE rain_mm IS NOT NULL AND wind_max IS NOT NULL) > 0 AND var_pop(CAST(wind_max AS DOUBLE)) FILTER (WHERE rain_mm IS NOT NULL AND wind_max IS NOT NULL) > 0 THEN corr(CAST(rain_mm AS DOUBLE), CAST(wind_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'rain_hours' AS var_a, 'humidity_mean' AS var_b, CAST(count(*) FILTER (WHERE rain_hours IS NOT NULL AND humidity_mean IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rain_hours IS NOT NULL AND humidity_mean IS NOT NULL) >= 2 AND var_pop(CAST(rain_hours AS DOUBLE)) FILTER (WHERE rain_hours IS NOT NULL AND humidity_mean IS NOT NULL) > 0 AND var_pop(CAST(humidity_mean AS DOUBLE)) FILTER (WHERE rain_hours IS NOT NULL AND humidity_mean IS NOT NULL) > 0 THEN corr(CAST(rain_hours AS DOUBLE), CAST(humidity_mean AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'rain_hours' AS var_a, 'wind_max' AS var_b, CAST(count(*) FILTER (WHERE rain_hours IS NOT NULL AND wind_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rain_hours IS NOT NULL AND wind_max IS NOT NULL) >= 2 AND var_pop(CAST(rain_hours AS DOUBLE)) FILTER (WHERE rain_hours IS NOT NULL AND wind_max IS NOT NULL) > 0 AND var_pop(CAST(wind_max AS DOUBLE)) FILTER (WHERE rain_hours IS NOT NULL AND wind_max IS NOT NULL) > 0 THEN corr(CAST(rain_hours AS DOUBLE), CAST(wind_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL
UNION ALL SELECT facility_id, 'humidity_mean' AS var_a, 'wind_max' AS var_b, CAST(count(*) FILTER (WHERE humidity_mean IS NOT NULL AND wind_max IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE humidity_mean IS NOT NULL AND wind_max IS NOT NULL) >= 2 AND var_pop(CAST(humidity_mean AS DOUBLE)) FILTER (WHERE humidity_mean IS NOT NULL AND wind_max IS NOT NULL) > 0 AND var_pop(CAST(wind_max AS DOUBLE)) FILTER (WHERE humidity_mean IS NOT NULL AND wind_max IS NOT NULL) > 0 THEN corr(CAST(humidity_mean AS DOUBLE), CAST(wind_max AS DOUBLE)) END AS r FROM enr GROUP BY ALL

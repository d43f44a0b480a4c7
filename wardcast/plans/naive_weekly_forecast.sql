-- Seven-day weekly-naive arrival forecast from the ingested history, banded by test MAE.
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
dc AS (SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n FROM h
       WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia' GROUP BY ALL),
db AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM dc GROUP BY ALL),
ds AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM db),
series AS (SELECT ds.facility_id, ds.date, CAST(coalesce(dc.n, 0) AS DOUBLE) AS arrivals FROM ds LEFT JOIN dc USING (facility_id, date)),
ext AS (SELECT * FROM series UNION ALL SELECT facility_id, CAST(hi + CAST(k AS INTEGER) AS DATE), NULL FROM db CROSS JOIN range(1, 8) r(k)),
f AS (SELECT *, lag(arrivals, 7) OVER (PARTITION BY facility_id ORDER BY date) AS fc FROM ext),
te AS (SELECT facility_id, avg(abs(arrivals - fc)) AS mae FROM f WHERE date > DATE '2026-02-28' AND fc IS NOT NULL AND arrivals IS NOT NULL GROUP BY ALL),
hz AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY date) AS h FROM f WHERE date >= DATE '2026-04-15')
SELECT hz.facility_id, hz.date AS target_date, CAST(h AS INTEGER) AS horizon_days, fc AS forecast,
       CAST(round(fc - mae, 2) AS DECIMAL(18, 2)) AS lower_bound, CAST(round(fc + mae, 2) AS DECIMAL(18, 2)) AS upper_bound
FROM hz LEFT JOIN te USING (facility_id) WHERE h <= 7

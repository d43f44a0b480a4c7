-- Stored errors of scored forecasts, and errors against the counts and totals of today.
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
i AS (SELECT DISTINCT * FROM billing_items),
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
a AS (
  SELECT 'arrivals' AS ledger, l.facility_id, l.model_name AS series, l.model_version, l.actual, l.forecast, CAST(coalesce(c.n, 0) AS DECIMAL(28, 2)) AS now
  FROM forecast_ledger l LEFT JOIN c USING (facility_id, target_date) WHERE l.actual IS NOT NULL
  UNION ALL
  SELECT 'revenue', l.facility_id, l.segment, l.model_version, l.actual, l.forecast, coalesce(p.total, 0)
  FROM revenue_ledger l LEFT JOIN panel p ON p.facility_id = l.facility_id AND p.segment = l.segment AND p.date = l.target_date
  WHERE l.actual IS NOT NULL
)
SELECT ledger, facility_id, series, model_version, count(*) AS scored, count(*) FILTER (WHERE now <> actual) AS changed,
       avg(CAST(now - actual AS DOUBLE)) AS mean_change, avg(CAST(abs(actual - forecast) AS DOUBLE)) AS stored_mae,
       avg(CAST(abs(now - forecast) AS DOUBLE)) AS restated_mae
FROM a GROUP BY ALL

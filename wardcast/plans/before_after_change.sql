-- Mean revenue sixty days before and after 2026-01-21 per series, with material changes.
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
a AS (
  SELECT facility_id, segment,
         avg(CAST(total AS DOUBLE)) FILTER (WHERE date BETWEEN DATE '2026-01-21' - 60 AND DATE '2026-01-21' - 1) AS mean_before,
         avg(CAST(total AS DOUBLE)) FILTER (WHERE date BETWEEN DATE '2026-01-21' + 1 AND DATE '2026-01-21' + 60) AS mean_after
  FROM panel GROUP BY ALL
)
SELECT *, mean_after - mean_before AS delta,
       CASE WHEN mean_before = 0 THEN NULL ELSE (mean_after - mean_before) / mean_before * 100 END AS delta_pct,
       abs(CASE WHEN mean_before = 0 THEN NULL ELSE (mean_after - mean_before) / mean_before * 100 END) > 10 AS material
FROM a

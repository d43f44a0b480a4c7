-- Adjusted skewness of daily segment revenue, raw and after log1p, with the log advice.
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
x AS (SELECT facility_id, segment, CAST(total AS DOUBLE) AS r, CASE WHEN total >= 0 THEN ln(1 + CAST(total AS DOUBLE)) END AS l FROM panel),
m AS (SELECT facility_id, segment, avg(r) AS mr, avg(l) AS ml FROM x GROUP BY ALL),
c AS (SELECT x.facility_id, x.segment, r - mr AS zr, l - ml AS zl FROM x JOIN m USING (facility_id, segment)),
a AS (
  SELECT facility_id, segment, count(zr) AS n, count(zl) AS nl,
         avg(zr * zr) AS m2r, avg(zr * zr * zr) AS m3r, avg(zl * zl) AS m2l, avg(zl * zl * zl) AS m3l
  FROM c GROUP BY ALL
)
SELECT facility_id, segment, CAST(n AS BIGINT) AS n,
       CASE WHEN n < 3 THEN NULL WHEN m2r = 0 THEN 0.0 ELSE m3r / power(m2r, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew_raw,
       CASE WHEN nl < 3 THEN NULL WHEN m2l = 0 THEN 0.0 ELSE m3l / power(m2l, 1.5) * sqrt(nl * (nl - 1)) / (nl - 2) END AS skew_log,
       CASE WHEN n < 3 THEN NULL WHEN m2r = 0 THEN false ELSE m3r / power(m2r, 1.5) * sqrt(n * (n - 1)) / (n - 2) > 0.8 END AS use_log
FROM a

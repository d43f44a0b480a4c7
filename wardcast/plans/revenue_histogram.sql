-- Fifty equal-width bins of daily segment revenue, raw and after log1p, per series.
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
v AS (
  SELECT facility_id, segment, 'raw' AS scale, CAST(total AS DOUBLE) AS v FROM panel
  UNION ALL SELECT facility_id, segment, 'log1p', ln(1 + CAST(total AS DOUBLE)) FROM panel WHERE total >= 0
),
r AS (SELECT facility_id, segment, scale, min(v) AS lo, max(v) AS hi FROM v GROUP BY ALL),
c AS (
  SELECT v.facility_id, v.segment, v.scale,
         CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v.v - r.lo) / ((r.hi - r.lo) / 50)) AS INTEGER) + 1, 50) END AS bin,
         count(*) AS days
  FROM v JOIN r USING (facility_id, segment, scale) GROUP BY ALL
),
g AS (SELECT r.*, CAST(unnest(range(1, 51)) AS INTEGER) AS bin FROM r)
SELECT g.facility_id, g.segment, g.scale, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 50) AS lower,
       g.lo + g.bin * ((g.hi - g.lo) / 50) AS upper, CAST(coalesce(c.days, 0) AS BIGINT) AS days
FROM g LEFT JOIN c USING (facility_id, segment, scale, bin)

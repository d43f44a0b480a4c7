-- Panel measures and lags ranked by absolute correlation with daily segment revenue.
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
x AS (
  SELECT facility_id, segment, CAST(total AS DOUBLE) AS total, CAST(encounters AS DOUBLE) AS encounters,
         CAST(icu_amount AS DOUBLE) AS icu_amount, CAST(icu_encounters AS DOUBLE) AS icu_encounters,
         CAST(surgery_amount AS DOUBLE) AS surgery_amount, CAST(hemodynamics_amount AS DOUBLE) AS hemodynamics_amount,
         CAST(lag(total, 1) OVER w AS DOUBLE) AS total_lag_1d, CAST(lag(total, 7) OVER w AS DOUBLE) AS total_lag_7d,
         CAST(lag(total, 14) OVER w AS DOUBLE) AS total_lag_14d, CAST(lag(encounters, 1) OVER w AS DOUBLE) AS encounters_lag_1d,
         CAST(lag(encounters, 7) OVER w AS DOUBLE) AS encounters_lag_7d, CAST(lag(encounters, 14) OVER w AS DOUBLE) AS encounters_lag_14d
  FROM panel WINDOW w AS (PARTITION BY facility_id, segment ORDER BY date)
),
c AS (
  SELECT facility_id, segment, 'encounters' AS feature, CASE WHEN count(encounters) >= 2 AND var_pop(encounters) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE encounters IS NOT NULL) > 0 THEN corr(encounters, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'icu_amount' AS feature, CASE WHEN count(icu_amount) >= 2 AND var_pop(icu_amount) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE icu_amount IS NOT NULL) > 0 THEN corr(icu_amount, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'icu_encounters' AS feature, CASE WHEN count(icu_encounters) >= 2 AND var_pop(icu_encounters) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE icu_encounters IS NOT NULL) > 0 THEN corr(icu_encounters, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'surgery_amount' AS feature, CASE WHEN count(surgery_amount) >= 2 AND var_pop(surgery_amount) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE surgery_amount IS NOT NULL) > 0 THEN corr(surgery_amount, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'hemodynamics_amount' AS feature, CASE WHEN count(hemodynamics_amount) >= 2 AND var_pop(hemodynamics_amount) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE hemodynamics_amount IS NOT NULL) > 0 THEN corr(hemodynamics_amount, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'total_lag_1d' AS feature, CASE WHEN count(total_lag_1d) >= 2 AND var_pop(total_lag_1d) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE total_lag_1d IS NOT NULL) > 0 THEN corr(total_lag_1d, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'total_lag_7d' AS feature, CASE WHEN count(total_lag_7d) >= 2 AND var_pop(total_lag_7d) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE total_lag_7d IS NOT NULL) > 0 THEN corr(total_lag_7d, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'total_lag_14d' AS feature, CASE WHEN count(total_lag_14d) >= 2 AND var_pop(total_lag_14d) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE total_lag_14d IS NOT NULL) > 0 THEN corr(total_lag_14d, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'encounters_lag_1d' AS feature, CASE WHEN count(encounters_lag_1d) >= 2 AND var_pop(encounters_lag_1d) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE encounters_lag_1d IS NOT NULL) > 0 THEN corr(encounters_lag_1d, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'encounters_lag_7d' AS feature, CASE WHEN count(encounters_lag_7d) >= 2 AND var_pop(encounters_lag_7d) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE encounters_lag_7d IS NOT NULL) > 0 THEN corr(encounters_lag_7d, total) END AS r FROM x GROUP BY ALL
  UNION ALL SELECT facility_id, segment, 'encounters_lag_14d' AS feature, CASE WHEN count(encounters_lag_14d) >= 2 AND var_pop(encounters_lag_14d) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE encounters_lag_14d IS NOT NULL) > 0 THEN corr(encounters_lag_14d, total) END AS r FROM x GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY facility_id, segment ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 15

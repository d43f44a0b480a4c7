-- Sum of segment weekly naive forecasts on common test dates, with error measures.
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
f AS (SELECT *, lag(total, 7) OVER (PARTITION BY facility_id, segment ORDER BY date) AS fc FROM panel),
m AS (SELECT * FROM f WHERE (segment <> 'outpatient' OR total > 0) AND date > DATE '2026-02-20' AND fc IS NOT NULL),
d AS (SELECT facility_id, date, sum(CAST(total AS DOUBLE)) AS actual, sum(CAST(fc AS DOUBLE)) AS forecast
      FROM m GROUP BY ALL HAVING count(*) = 4),
md AS (SELECT facility_id, median(actual) AS med FROM d GROUP BY ALL),
a AS (
  SELECT facility_id, count(*) AS days, avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse,
         avg(actual) AS mean_actual, avg(abs(actual - forecast) / actual * 100) FILTER (WHERE actual >= 0.2 * med AND actual > 0) AS filtered_mape,
         avg(forecast) AS mean_forecast
  FROM d JOIN md USING (facility_id) GROUP BY ALL
)
SELECT facility_id, CAST(days AS BIGINT) AS days, mae, rmse, CASE WHEN mean_actual = 0 THEN NULL ELSE mae / mean_actual * 100 END AS mae_pct_of_mean,
       filtered_mape, mean_actual, mean_forecast
FROM a

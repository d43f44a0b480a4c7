-- Trailing 7, 14 and 30-day means of revenue, ticket and encounters, current day included.
WITH i AS (SELECT DISTINCT * FROM billing_items),
b AS (SELECT facility_id, min(entry_date) AS lo, max(entry_date) AS hi FROM billing_items GROUP BY ALL),
dd AS (
  SELECT facility_id, entry_date AS date, coalesce(sum(amount), 0) AS total, count(DISTINCT encounter_id) AS encounters,
         count(*) AS items,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'materiais'), 0) AS amount_materiais,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'medicamentos'), 0) AS amount_medicamentos,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'procedimentos'), 0) AS amount_procedimentos,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'diarias'), 0) AS amount_diarias,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'taxas'), 0) AS amount_taxas,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'honorarios'), 0) AS amount_honorarios,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'laboratorio'), 0) AS amount_laboratorio,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'radiologia'), 0) AS amount_radiologia,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'sadt'), 0) AS amount_sadt,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'opme'), 0) AS amount_opme,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'gases'), 0) AS amount_gases,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'dietas'), 0) AS amount_dietas,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'pacotes'), 0) AS amount_pacotes,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'extras'), 0) AS amount_extras
  FROM i GROUP BY ALL
),
ds AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
daily AS (
  SELECT ds.facility_id, ds.date, CAST(coalesce(dd.total, 0) AS DECIMAL(28, 2)) AS total,
       CAST(coalesce(dd.encounters, 0) AS BIGINT) AS encounters, CAST(coalesce(dd.items, 0) AS BIGINT) AS items,
       CASE WHEN coalesce(dd.encounters, 0) = 0 THEN NULL ELSE CAST(dd.total AS DOUBLE) / dd.encounters END AS ticket,
       CAST(coalesce(dd.amount_materiais, 0) AS DECIMAL(28, 2)) AS amount_materiais,
       CAST(coalesce(dd.amount_medicamentos, 0) AS DECIMAL(28, 2)) AS amount_medicamentos,
       CAST(coalesce(dd.amount_procedimentos, 0) AS DECIMAL(28, 2)) AS amount_procedimentos,
       CAST(coalesce(dd.amount_diarias, 0) AS DECIMAL(28, 2)) AS amount_diarias,
       CAST(coalesce(dd.amount_taxas, 0) AS DECIMAL(28, 2)) AS amount_taxas,
       CAST(coalesce(dd.amount_honorarios, 0) AS DECIMAL(28, 2)) AS amount_honorarios,
       CAST(coalesce(dd.amount_laboratorio, 0) AS DECIMAL(28, 2)) AS amount_laboratorio,
       CAST(coalesce(dd.amount_radiologia, 0) AS DECIMAL(28, 2)) AS amount_radiologia,
       CAST(coalesce(dd.amount_sadt, 0) AS DECIMAL(28, 2)) AS amount_sadt,
       CAST(coalesce(dd.amount_opme, 0) AS DECIMAL(28, 2)) AS amount_opme,
       CAST(coalesce(dd.amount_gases, 0) AS DECIMAL(28, 2)) AS amount_gases,
       CAST(coalesce(dd.amount_dietas, 0) AS DECIMAL(28, 2)) AS amount_dietas,
       CAST(coalesce(dd.amount_pacotes, 0) AS DECIMAL(28, 2)) AS amount_pacotes,
       CAST(coalesce(dd.amount_extras, 0) AS DECIMAL(28, 2)) AS amount_extras
  FROM ds LEFT JOIN dd USING (facility_id, date)
)
SELECT facility_id, date,
  CASE WHEN count(total) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(CAST(total AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS total_ma_7,
  CASE WHEN count(total) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(CAST(total AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS total_ma_14,
  CASE WHEN count(total) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(CAST(total AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS total_ma_30,
  CASE WHEN count(ticket) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(CAST(ticket AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ticket_ma_7,
  CASE WHEN count(ticket) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(CAST(ticket AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS ticket_ma_14,
  CASE WHEN count(ticket) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(CAST(ticket AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS ticket_ma_30,
  CASE WHEN count(encounters) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(CAST(encounters AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS encounters_ma_7,
  CASE WHEN count(encounters) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(CAST(encounters AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS encounters_ma_14,
  CASE WHEN count(encounters) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(CAST(encounters AS DOUBLE)) OVER (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS encounters_ma_30
FROM daily

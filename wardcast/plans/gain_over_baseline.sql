-- One-day-ahead MAE of each model against the weekly naive forecast, ranked per facility.
WITH led AS (SELECT * FROM forecast_ledger WHERE actual IS NOT NULL),
dc AS (
  SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n FROM arrivals
  WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia' GROUP BY ALL
), db AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM dc GROUP BY ALL),
ds AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM db),
series AS (SELECT ds.facility_id, ds.date, CAST(coalesce(dc.n, 0) AS BIGINT) AS arrivals FROM ds LEFT JOIN dc USING (facility_id, date)),
nv AS (SELECT facility_id, CAST(date + 7 AS DATE) AS target_date, arrivals AS naive FROM series),
a AS (SELECT facility_id, model_id, count(*) AS rows, avg(abs(CAST(actual - forecast AS DOUBLE))) AS mae,
             avg(abs(CAST(actual AS DOUBLE) - naive)) AS baseline_mae
      FROM led JOIN nv USING (facility_id, target_date) WHERE horizon_days = 1 GROUP BY ALL)
SELECT facility_id, model_id, CAST(rows AS BIGINT) AS rows, mae, baseline_mae,
       CASE WHEN baseline_mae = 0 THEN NULL ELSE (1 - mae / baseline_mae) * 100 END AS gain_pct,
       CAST(row_number() OVER (PARTITION BY facility_id ORDER BY mae, model_id) AS INTEGER) AS rank
FROM a

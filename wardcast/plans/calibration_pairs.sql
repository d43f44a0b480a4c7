-- Actual, forecast, weekly naive value and band per scored ledger row.
WITH led AS (SELECT * FROM forecast_ledger WHERE actual IS NOT NULL),
dc AS (
  SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n FROM arrivals
  WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia' GROUP BY ALL
), db AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM dc GROUP BY ALL),
ds AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM db),
series AS (SELECT ds.facility_id, ds.date, CAST(coalesce(dc.n, 0) AS BIGINT) AS arrivals FROM ds LEFT JOIN dc USING (facility_id, date)),
nv AS (SELECT facility_id, CAST(date + 7 AS DATE) AS target_date, arrivals AS naive FROM series)
SELECT facility_id, target_date, horizon_days, model_id, actual, forecast, naive, lower_bound, upper_bound,
       CAST(actual - forecast AS DECIMAL(19, 2)) AS residual, lower_bound <= actual AND actual <= upper_bound AS inside_band
FROM led LEFT JOIN nv USING (facility_id, target_date)

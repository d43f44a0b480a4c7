-- The ledger after scoring unscored closed days against arrival counts (history plus appended rows).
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
x AS (SELECT l.*, c.n, l.actual IS NULL AND l.target_date < DATE '2026-04-15' AND c.n IS NOT NULL AS upd
      FROM forecast_ledger l LEFT JOIN c USING (facility_id, target_date))
SELECT facility_id, target_date, horizon_days, model_id, model_name, model_version, forecast, lower_bound, upper_bound,
       features_used, features_hash, generated_at,
       CASE WHEN upd THEN CAST(n AS DECIMAL(18, 2)) ELSE actual END AS actual,
       CASE WHEN upd THEN CAST(abs(forecast - n) AS DECIMAL(18, 2)) ELSE abs_error END AS abs_error,
       CASE WHEN upd THEN (CASE WHEN n < 10 THEN NULL
                                ELSE CAST(round(least(CAST(abs(forecast - n) AS DECIMAL(20, 2)) * 100 / n, 9999.999), 3) AS DECIMAL(7, 3)) END)
            ELSE pct_error END AS pct_error,
       CASE WHEN upd THEN TIMESTAMP '2026-04-15 04:45:00' ELSE actual_updated_at END AS actual_updated_at,
       coalesce(upd, false) AS updated
FROM x

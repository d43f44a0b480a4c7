-- One-day-ahead error over each model's last 14 scored days per facility, beside its test error.
WITH r AS (
  SELECT *, dense_rank() OVER (PARTITION BY facility_id, model_id ORDER BY target_date DESC) AS nth
  FROM forecast_ledger WHERE actual IS NOT NULL AND horizon_days = 1
),
e AS (
  SELECT facility_id, model_id, CAST(count(*) AS INTEGER) AS scored_days, min(target_date) AS first_date, max(target_date) AS last_date,
         avg(CAST(abs(actual - forecast) AS DOUBLE)) AS mae
  FROM r WHERE nth <= 14 GROUP BY ALL
)
SELECT facility_id, model_id, status, scored_days, first_date, last_date, mae, test_mae, mae > 1.25 * test_mae AS alert
FROM e LEFT JOIN model_registry m ON m.id = e.model_id

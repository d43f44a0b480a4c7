-- The five largest one-day-ahead misses per model.
WITH led AS (SELECT * FROM forecast_ledger WHERE actual IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY abs_error DESC, target_date, facility_id) AS rank
      FROM led WHERE horizon_days = 1)
SELECT model_id, CAST(rank AS INTEGER) AS rank, facility_id, target_date, actual, forecast,
       CAST(actual - forecast AS DECIMAL(19, 2)) AS error, abs_error,
       (['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])[isodow(target_date)] AS weekday
FROM r WHERE rank <= 5

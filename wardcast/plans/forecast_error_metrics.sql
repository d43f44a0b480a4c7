-- MAE, RMSE and MAPE of scored ledger forecasts per model and horizon.
WITH led AS (SELECT * FROM forecast_ledger WHERE actual IS NOT NULL)
SELECT model_id, horizon_days, CAST(count(*) AS BIGINT) AS rows, avg(abs(CAST(actual - forecast AS DOUBLE))) AS mae,
       sqrt(avg(power(CAST(actual - forecast AS DOUBLE), 2))) AS rmse,
       avg(abs(CAST(actual - forecast AS DOUBLE)) / CAST(actual AS DOUBLE) * 100) FILTER (WHERE actual <> 0) AS mape,
       CAST(count(*) FILTER (WHERE actual = 0) AS BIGINT) AS zero_actuals, avg(CAST(actual AS DOUBLE)) AS mean_actual
FROM led GROUP BY ALL

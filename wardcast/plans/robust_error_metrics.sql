-- MAE as % of mean, median absolute error and a MAPE over non-tiny days per model.
WITH led AS (SELECT * FROM forecast_ledger WHERE actual IS NOT NULL),
x AS (SELECT model_id, CAST(actual AS DOUBLE) AS a, CAST(forecast AS DOUBLE) AS f FROM led),
m AS (SELECT model_id, median(a) AS med_a, median(abs(a - f)) AS median_ae, avg(abs(a - f)) AS mae, avg(a) AS mean_a FROM x GROUP BY ALL)
SELECT m.model_id, CASE WHEN mean_a = 0 THEN NULL ELSE mae / mean_a * 100 END AS mae_pct_of_mean, median_ae,
       avg(abs(a - f) / a * 100) FILTER (WHERE a >= 0.2 * med_a AND a > 0) AS filtered_mape,
       CAST(count(*) FILTER (WHERE a >= 0.2 * med_a AND a > 0) AS BIGINT) AS filtered_rows
FROM x JOIN m USING (model_id) GROUP BY m.model_id, mean_a, mae, median_ae

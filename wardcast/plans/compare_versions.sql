-- Test metrics of er_volume v1.0 and v2.0 side by side from their cards.
WITH c AS (SELECT version, CAST(document AS JSON) AS d FROM model_cards WHERE model_name = 'er_volume'),
p AS (
  SELECT version, CAST(d->'metrics'->>'mae_test' AS DOUBLE) AS mae, CAST(d->'metrics'->>'mape_test' AS DOUBLE) AS mape,
         CAST(d->'metrics'->>'rmse_test' AS DOUBLE) AS rmse,
         strftime(coalesce(TRY_CAST(d->>'test_start' AS DATE), TRY_CAST(trim(split_part(d->>'test_period', ' a ', 1)) AS DATE)), '%Y-%m-%d')
           || ' a ' ||
         strftime(coalesce(TRY_CAST(d->>'test_end' AS DATE), TRY_CAST(trim(split_part(d->>'test_period', ' a ', 2)) AS DATE)), '%Y-%m-%d') AS period
  FROM c
),
o AS (SELECT * FROM p WHERE version = 'v1.0'), n AS (SELECT * FROM p WHERE version = 'v2.0')
SELECT 'mae' AS metric, o.mae AS old, n.mae AS new, n.mae - o.mae AS delta, o.period AS old_test_period, n.period AS new_test_period FROM o, n
UNION ALL SELECT 'mape', o.mape, n.mape, n.mape - o.mape, o.period, n.period FROM o, n
UNION ALL SELECT 'rmse', o.rmse, n.rmse, NULL, o.period, n.period FROM o, n

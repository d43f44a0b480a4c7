-- Typed fields of the three model card shapes.
WITH c AS (SELECT card_id, model_name, version, CAST(document AS JSON) AS d FROM model_cards)
SELECT card_id, model_name, version, CAST(d->>'num_features' AS INTEGER) AS n_features,
       CAST(d->'features' AS VARCHAR[]) AS features, CAST(d->>'num_trees' AS INTEGER) AS n_trees,
       coalesce(TRY_CAST(d->>'train_start' AS DATE), TRY_CAST(trim(split_part(d->>'train_period', ' a ', 1)) AS DATE)) AS train_start,
       coalesce(TRY_CAST(d->>'train_end' AS DATE), TRY_CAST(trim(split_part(d->>'train_period', ' a ', 2)) AS DATE)) AS train_end,
       coalesce(TRY_CAST(d->>'validation_start' AS DATE), TRY_CAST(trim(split_part(d->>'validation_period', ' a ', 1)) AS DATE)) AS validation_start,
       coalesce(TRY_CAST(d->>'validation_end' AS DATE), TRY_CAST(trim(split_part(d->>'validation_period', ' a ', 2)) AS DATE)) AS validation_end,
       coalesce(TRY_CAST(d->>'test_start' AS DATE), TRY_CAST(trim(split_part(d->>'test_period', ' a ', 1)) AS DATE)) AS test_start,
       coalesce(TRY_CAST(d->>'test_end' AS DATE), TRY_CAST(trim(split_part(d->>'test_period', ' a ', 2)) AS DATE)) AS test_end,
       CAST(d->'metrics'->>'mae_test' AS DOUBLE) AS test_mae, CAST(d->'metrics'->>'mape_test' AS DOUBLE) AS test_mape,
       CAST(d->'metrics'->>'rmse_test' AS DOUBLE) AS test_rmse, CAST(d->'metrics'->>'mae_validation' AS DOUBLE) AS validation_mae,
       coalesce(CAST(d->'metrics'->>'mae_baseline_test' AS DOUBLE), CAST(d->'metrics'->>'mae_baseline' AS DOUBLE)) AS baseline_mae,
       CAST(d->>'uses_log1p' AS BOOLEAN) AS uses_log1p
FROM c

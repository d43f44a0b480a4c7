-- Registry id and status of every model that produced new forecasts.
WITH p AS (SELECT DISTINCT model_name, model_version FROM forecast_runs),
r AS (SELECT model_name, version, min(id) AS id FROM model_registry GROUP BY ALL)
SELECT p.model_name, p.model_version, r.id AS model_id, g.status
FROM p JOIN r ON r.model_name = p.model_name AND r.version = p.model_version JOIN model_registry g ON g.id = r.id

-- The ledger after merging the latest run row of each key.
WITH reg AS (SELECT model_name, version, min(id) AS id FROM model_registry GROUP BY ALL),
runs AS (
  SELECT r.*, reg.id AS model_id,
         row_number() OVER (PARTITION BY r.facility_id, r.target_date, r.horizon_days, reg.id ORDER BY r.generated_at DESC, r.run_id DESC) AS rn
  FROM forecast_runs r JOIN reg ON reg.model_name = r.model_name AND reg.version = r.model_version
),
n AS (SELECT * FROM runs WHERE rn = 1)
SELECT coalesce(l.facility_id, n.facility_id) AS facility_id, coalesce(l.target_date, n.target_date) AS target_date,
       coalesce(l.horizon_days, n.horizon_days) AS horizon_days, coalesce(l.model_id, n.model_id) AS model_id,
       CASE WHEN l.model_id IS NOT NULL THEN l.model_name ELSE n.model_name END AS model_name,
       CASE WHEN l.model_id IS NOT NULL THEN l.model_version ELSE n.model_version END AS model_version,
       CASE WHEN n.model_id IS NOT NULL THEN n.forecast ELSE l.forecast END AS forecast,
       CASE WHEN n.model_id IS NOT NULL THEN n.lower_bound ELSE l.lower_bound END AS lower_bound,
       CASE WHEN n.model_id IS NOT NULL THEN n.upper_bound ELSE l.upper_bound END AS upper_bound,
       CASE WHEN n.model_id IS NOT NULL THEN n.features_used ELSE l.features_used END AS features_used,
       CASE WHEN n.model_id IS NOT NULL THEN n.features_hash ELSE l.features_hash END AS features_hash,
       CASE WHEN n.model_id IS NOT NULL THEN n.generated_at ELSE l.generated_at END AS generated_at,
       CASE WHEN n.model_id IS NOT NULL THEN NULL ELSE l.actual END AS actual,
       CASE WHEN n.model_id IS NOT NULL THEN NULL ELSE l.abs_error END AS abs_error,
       CASE WHEN n.model_id IS NOT NULL THEN NULL ELSE l.pct_error END AS pct_error,
       CASE WHEN n.model_id IS NOT NULL THEN NULL ELSE l.actual_updated_at END AS actual_updated_at
FROM forecast_ledger l FULL OUTER JOIN n ON l.facility_id = n.facility_id AND l.target_date = n.target_date
     AND l.horizon_days = n.horizon_days AND l.model_id = n.model_id

-- Each model's deployments in order with when each stopped serving.
WITH d AS (
  SELECT deployment_id, model_id, status, deployed_at, retired_at,
    CAST(row_number() OVER w AS INTEGER) AS seq,
    lead(deployment_id) OVER w AS next_deployment_id, lead(deployed_at) OVER w AS next_at
  FROM deployment WINDOW w AS (PARTITION BY model_id ORDER BY deployed_at, deployment_id)
)
SELECT deployment_id, model_id, seq, status, deployed_at, next_deployment_id,
  coalesce(retired_at, next_at) AS live_until,
  (epoch_us(coalesce(retired_at, next_at)) - epoch_us(deployed_at)) / 86400000000.0 AS live_days
FROM d

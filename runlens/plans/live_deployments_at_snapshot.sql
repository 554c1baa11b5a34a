-- Every snapshot of an existing run with the deployments of its model that were live when it was recorded.
WITH served AS (
  SELECT *, coalesce(retired_at, lead(deployed_at) OVER (PARTITION BY model_id, environment ORDER BY deployed_at, deployment_id)) AS until
  FROM (SELECT DISTINCT * FROM deployment) WHERE status <> 'Failed')
SELECT m.run_id, m.snapshot_id, d.deployment_id, d.environment, d.version_number AS live_version, d.version_number = r.version_no AS same_version
FROM (SELECT DISTINCT run_id, snapshot_id, recorded_at FROM evaluation_metric) m
JOIN (SELECT DISTINCT run_id, model_id, version_no FROM training_run) r USING (run_id)
JOIN served d ON d.model_id = r.model_id AND m.recorded_at >= d.deployed_at AND (d.until IS NULL OR m.recorded_at < d.until)

-- Retention purge of models created before 2024, with what it removes per table.
WITH dm AS (SELECT model_id FROM model WHERE created_at < TIMESTAMP '2024-01-01 00:00:00'),
dv AS (SELECT DISTINCT model_id, version_no FROM model_version WHERE model_id IN (SELECT model_id FROM dm)),
dr AS (SELECT DISTINCT r.run_id FROM training_run r JOIN dv ON dv.model_id = r.model_id AND dv.version_no = r.version_no),
dd AS (SELECT DISTINCT d.deployment_id FROM deployment d JOIN dv ON dv.model_id = d.model_id AND dv.version_no = d.version_number),
counts AS (
  SELECT 'model' AS table_name, (SELECT count(*) FROM model) AS rows_before,
    (SELECT count(*) FROM model WHERE model_id IN (SELECT model_id FROM dm)) AS rows_deleted, 0 AS refs_cleared
  UNION ALL SELECT 'model_version', (SELECT count(*) FROM model_version),
    (SELECT count(*) FROM model_version v WHERE EXISTS (SELECT 1 FROM dv WHERE dv.model_id = v.model_id AND dv.version_no = v.version_no)), 0
  UNION ALL SELECT 'training_run', (SELECT count(*) FROM training_run),
    (SELECT count(*) FROM training_run WHERE run_id IN (SELECT run_id FROM dr)), 0
  UNION ALL SELECT 'hyperparameter', (SELECT count(*) FROM hyperparameter), (SELECT count(*) FROM hyperparameter WHERE run_id IN (SELECT run_id FROM dr)), 0
  UNION ALL SELECT 'evaluation_metric', (SELECT count(*) FROM evaluation_metric), (SELECT count(*) FROM evaluation_metric WHERE run_id IN (SELECT run_id FROM dr)), 0
  UNION ALL SELECT 'model_artifact', (SELECT count(*) FROM model_artifact), (SELECT count(*) FROM model_artifact WHERE run_id IN (SELECT run_id FROM dr)), 0
  UNION ALL SELECT 'dataset_used', (SELECT count(*) FROM dataset_used), (SELECT count(*) FROM dataset_used WHERE run_id IN (SELECT run_id FROM dr)), 0
  UNION ALL SELECT 'deployment', (SELECT count(*) FROM deployment),
    (SELECT count(*) FROM deployment WHERE deployment_id IN (SELECT deployment_id FROM dd)),
    (SELECT count(*) FROM deployment WHERE deployment_id NOT IN (SELECT deployment_id FROM dd)
       AND compared_with IN (SELECT deployment_id FROM dd))
  UNION ALL SELECT 'user_link', (SELECT count(*) FROM user_link),
    (SELECT count(*) FROM user_link WHERE (link_type = 'model' AND target_id IN (SELECT model_id FROM dm))
       OR (link_type = 'deployment' AND target_id IN (SELECT deployment_id FROM dd))), 0
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after, CAST(refs_cleared AS BIGINT) AS refs_cleared
FROM counts

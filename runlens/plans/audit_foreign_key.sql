-- Child rows whose non-NULL reference names no parent row.
SELECT 'model_version' AS table_name, 'fk:model_id' AS rule, concat_ws('|', coalesce(CAST(c.model_id AS VARCHAR), ''), coalesce(CAST(c.version_no AS VARCHAR), '')) AS row_key FROM model_version c WHERE c.model_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM model p WHERE p.model_id = c.model_id)
UNION
SELECT 'dataset_version' AS table_name, 'fk:dataset_id' AS rule, concat_ws('|', coalesce(CAST(c.dataset_id AS VARCHAR), ''), coalesce(CAST(c.version_no AS VARCHAR), '')) AS row_key FROM dataset_version c WHERE c.dataset_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dataset p WHERE p.dataset_id = c.dataset_id)
UNION
SELECT 'training_run' AS table_name, 'fk:user_id' AS rule, concat_ws('|', coalesce(CAST(c.run_id AS VARCHAR), '')) AS row_key FROM training_run c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
UNION
SELECT 'training_run' AS table_name, 'fk:model_id,version_no' AS rule, concat_ws('|', coalesce(CAST(c.run_id AS VARCHAR), '')) AS row_key FROM training_run c WHERE c.model_id IS NOT NULL AND c.version_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM model_version p WHERE p.model_id = c.model_id AND p.version_no = c.version_no)
UNION
SELECT 'hyperparameter' AS table_name, 'fk:run_id' AS rule, concat_ws('|', coalesce(CAST(c.run_id AS VARCHAR), ''), coalesce(CAST(c.parameter_name AS VARCHAR), '')) AS row_key FROM hyperparameter c WHERE c.run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM training_run p WHERE p.run_id = c.run_id)
UNION
SELECT 'evaluation_metric' AS table_name, 'fk:run_id' AS rule, concat_ws('|', coalesce(CAST(c.run_id AS VARCHAR), ''), coalesce(CAST(c.snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric c WHERE c.run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM training_run p WHERE p.run_id = c.run_id)
UNION
SELECT 'model_artifact' AS table_name, 'fk:user_id' AS rule, concat_ws('|', coalesce(CAST(c.artifact_id AS VARCHAR), '')) AS row_key FROM model_artifact c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
UNION
SELECT 'model_artifact' AS table_name, 'fk:run_id' AS rule, concat_ws('|', coalesce(CAST(c.artifact_id AS VARCHAR), '')) AS row_key FROM model_artifact c WHERE c.run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM training_run p WHERE p.run_id = c.run_id)
UNION
SELECT 'deployment' AS table_name, 'fk:model_id,version_number' AS rule, concat_ws('|', coalesce(CAST(c.deployment_id AS VARCHAR), '')) AS row_key FROM deployment c WHERE c.model_id IS NOT NULL AND c.version_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM model_version p WHERE p.model_id = c.model_id AND p.version_no = c.version_number)
UNION
SELECT 'deployment' AS table_name, 'fk:compared_with' AS rule, concat_ws('|', coalesce(CAST(c.deployment_id AS VARCHAR), '')) AS row_key FROM deployment c WHERE c.compared_with IS NOT NULL AND NOT EXISTS (SELECT 1 FROM deployment p WHERE p.deployment_id = c.compared_with)
UNION
SELECT 'dataset_used' AS table_name, 'fk:run_id' AS rule, concat_ws('|', coalesce(CAST(c.run_id AS VARCHAR), ''), coalesce(CAST(c.dataset_id AS VARCHAR), ''), coalesce(CAST(c.version_no AS VARCHAR), '')) AS row_key FROM dataset_used c WHERE c.run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM training_run p WHERE p.run_id = c.run_id)
UNION
SELECT 'dataset_used' AS table_name, 'fk:dataset_id,version_no' AS rule, concat_ws('|', coalesce(CAST(c.run_id AS VARCHAR), ''), coalesce(CAST(c.dataset_id AS VARCHAR), ''), coalesce(CAST(c.version_no AS VARCHAR), '')) AS row_key FROM dataset_used c WHERE c.dataset_id IS NOT NULL AND c.version_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dataset_version p WHERE p.dataset_id = c.dataset_id AND p.version_no = c.version_no)
UNION
SELECT 'user_link' AS table_name, 'fk:user_id' AS rule, concat_ws('|', coalesce(CAST(c.user_id AS VARCHAR), ''), coalesce(CAST(c.link_type AS VARCHAR), ''), coalesce(CAST(c.target_id AS VARCHAR), '')) AS row_key FROM user_link c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
UNION
SELECT 'user_link', 'fk:target_id', concat_ws('|', coalesce(CAST(c.user_id AS VARCHAR), ''), coalesce(CAST(c.link_type AS VARCHAR), ''), coalesce(CAST(c.target_id AS VARCHAR), '')) FROM user_link c
WHERE c.target_id IS NOT NULL AND NOT (
  (c.link_type = 'model' AND EXISTS (SELECT 1 FROM model p WHERE p.model_id = c.target_id))
  OR (c.link_type = 'dataset' AND EXISTS (SELECT 1 FROM dataset p WHERE p.dataset_id = c.target_id))
  OR (c.link_type = 'deployment' AND EXISTS (SELECT 1 FROM deployment p WHERE p.deployment_id = c.target_id)))

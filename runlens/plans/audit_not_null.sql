-- Rows where a required column is NULL.
SELECT 'users' AS table_name, 'not_null:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE user_id IS NULL
UNION
SELECT 'users' AS table_name, 'not_null:password_hash' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE password_hash IS NULL
UNION
SELECT 'users' AS table_name, 'not_null:role' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE role IS NULL
UNION
SELECT 'users' AS table_name, 'not_null:created_at' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE created_at IS NULL
UNION
SELECT 'users' AS table_name, 'not_null:email' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE email IS NULL
UNION
SELECT 'users' AS table_name, 'not_null:first_name' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE first_name IS NULL
UNION
SELECT 'model' AS table_name, 'not_null:model_id' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE model_id IS NULL
UNION
SELECT 'model' AS table_name, 'not_null:model_name' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE model_name IS NULL
UNION
SELECT 'model' AS table_name, 'not_null:description' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE description IS NULL
UNION
SELECT 'model' AS table_name, 'not_null:problem_type' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE problem_type IS NULL
UNION
SELECT 'model' AS table_name, 'not_null:license_type' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE license_type IS NULL
UNION
SELECT 'model' AS table_name, 'not_null:is_public' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE is_public IS NULL
UNION
SELECT 'model' AS table_name, 'not_null:created_at' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE created_at IS NULL
UNION
SELECT 'model' AS table_name, 'not_null:category' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE category IS NULL
UNION
SELECT 'dataset' AS table_name, 'not_null:dataset_id' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE dataset_id IS NULL
UNION
SELECT 'dataset' AS table_name, 'not_null:dataset_name' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE dataset_name IS NULL
UNION
SELECT 'dataset' AS table_name, 'not_null:description' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE description IS NULL
UNION
SELECT 'dataset' AS table_name, 'not_null:status' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE status IS NULL
UNION
SELECT 'dataset' AS table_name, 'not_null:source' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE source IS NULL
UNION
SELECT 'dataset' AS table_name, 'not_null:created_at' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE created_at IS NULL
UNION
SELECT 'dataset' AS table_name, 'not_null:is_public' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE is_public IS NULL
UNION
SELECT 'model_version' AS table_name, 'not_null:model_id' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE model_id IS NULL
UNION
SELECT 'model_version' AS table_name, 'not_null:version_no' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE version_no IS NULL
UNION
SELECT 'model_version' AS table_name, 'not_null:algorithm' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE algorithm IS NULL
UNION
SELECT 'model_version' AS table_name, 'not_null:status' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE status IS NULL
UNION
SELECT 'model_version' AS table_name, 'not_null:created_at' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE created_at IS NULL
UNION
SELECT 'model_version' AS table_name, 'not_null:description' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE description IS NULL
UNION
SELECT 'dataset_version' AS table_name, 'not_null:dataset_id' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_version WHERE dataset_id IS NULL
UNION
SELECT 'dataset_version' AS table_name, 'not_null:version_no' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_version WHERE version_no IS NULL
UNION
SELECT 'dataset_version' AS table_name, 'not_null:changelog' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_version WHERE changelog IS NULL
UNION
SELECT 'dataset_version' AS table_name, 'not_null:num_rows' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_version WHERE num_rows IS NULL
UNION
SELECT 'dataset_version' AS table_name, 'not_null:num_features' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_version WHERE num_features IS NULL
UNION
SELECT 'dataset_version' AS table_name, 'not_null:created_at' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_version WHERE created_at IS NULL
UNION
SELECT 'training_run' AS table_name, 'not_null:run_id' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key FROM training_run WHERE run_id IS NULL
UNION
SELECT 'training_run' AS table_name, 'not_null:status' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key FROM training_run WHERE status IS NULL
UNION
SELECT 'training_run' AS table_name, 'not_null:created_at' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key FROM training_run WHERE created_at IS NULL
UNION
SELECT 'training_run' AS table_name, 'not_null:start_time' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key FROM training_run WHERE start_time IS NULL
UNION
SELECT 'training_run' AS table_name, 'not_null:model_id' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key FROM training_run WHERE model_id IS NULL
UNION
SELECT 'training_run' AS table_name, 'not_null:version_no' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key FROM training_run WHERE version_no IS NULL
UNION
SELECT 'hyperparameter' AS table_name, 'not_null:run_id' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) AS row_key FROM hyperparameter WHERE run_id IS NULL
UNION
SELECT 'hyperparameter' AS table_name, 'not_null:parameter_name' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) AS row_key FROM hyperparameter WHERE parameter_name IS NULL
UNION
SELECT 'hyperparameter' AS table_name, 'not_null:data_type' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) AS row_key FROM hyperparameter WHERE data_type IS NULL
UNION
SELECT 'hyperparameter' AS table_name, 'not_null:value' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) AS row_key FROM hyperparameter WHERE value IS NULL
UNION
SELECT 'evaluation_metric' AS table_name, 'not_null:run_id' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric WHERE run_id IS NULL
UNION
SELECT 'evaluation_metric' AS table_name, 'not_null:snapshot_id' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric WHERE snapshot_id IS NULL
UNION
SELECT 'evaluation_metric' AS table_name, 'not_null:recall' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric WHERE recall IS NULL
UNION
SELECT 'evaluation_metric' AS table_name, 'not_null:accuracy' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric WHERE accuracy IS NULL
UNION
SELECT 'evaluation_metric' AS table_name, 'not_null:recorded_at' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric WHERE recorded_at IS NULL
UNION
SELECT 'evaluation_metric' AS table_name, 'not_null:validation_loss' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric WHERE validation_loss IS NULL
UNION
SELECT 'evaluation_metric' AS table_name, 'not_null:precision_score' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric WHERE precision_score IS NULL
UNION
SELECT 'evaluation_metric' AS table_name, 'not_null:f1_score' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key FROM evaluation_metric WHERE f1_score IS NULL
UNION
SELECT 'model_artifact' AS table_name, 'not_null:artifact_id' AS rule, concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) AS row_key FROM model_artifact WHERE artifact_id IS NULL
UNION
SELECT 'model_artifact' AS table_name, 'not_null:file_size' AS rule, concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) AS row_key FROM model_artifact WHERE file_size IS NULL
UNION
SELECT 'model_artifact' AS table_name, 'not_null:file_path' AS rule, concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) AS row_key FROM model_artifact WHERE file_path IS NULL
UNION
SELECT 'model_artifact' AS table_name, 'not_null:uploaded_at' AS rule, concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) AS row_key FROM model_artifact WHERE uploaded_at IS NULL
UNION
SELECT 'model_artifact' AS table_name, 'not_null:file_types' AS rule, concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) AS row_key FROM model_artifact WHERE file_types IS NULL
UNION
SELECT 'deployment' AS table_name, 'not_null:deployment_id' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE deployment_id IS NULL
UNION
SELECT 'deployment' AS table_name, 'not_null:deployed_at' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE deployed_at IS NULL
UNION
SELECT 'deployment' AS table_name, 'not_null:status' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE status IS NULL
UNION
SELECT 'deployment' AS table_name, 'not_null:server_info' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE server_info IS NULL
UNION
SELECT 'deployment' AS table_name, 'not_null:environment' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE environment IS NULL
UNION
SELECT 'deployment' AS table_name, 'not_null:model_id' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE model_id IS NULL
UNION
SELECT 'deployment' AS table_name, 'not_null:version_number' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE version_number IS NULL
UNION
SELECT 'dataset_used' AS table_name, 'not_null:run_id' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_used WHERE run_id IS NULL
UNION
SELECT 'dataset_used' AS table_name, 'not_null:dataset_id' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_used WHERE dataset_id IS NULL
UNION
SELECT 'dataset_used' AS table_name, 'not_null:version_no' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_used WHERE version_no IS NULL
UNION
SELECT 'dataset_used' AS table_name, 'not_null:split_type' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_used WHERE split_type IS NULL
UNION
SELECT 'user_link' AS table_name, 'not_null:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) AS row_key FROM user_link WHERE user_id IS NULL
UNION
SELECT 'user_link' AS table_name, 'not_null:link_type' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) AS row_key FROM user_link WHERE link_type IS NULL
UNION
SELECT 'user_link' AS table_name, 'not_null:target_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) AS row_key FROM user_link WHERE target_id IS NULL
UNION
SELECT 'user_link' AS table_name, 'not_null:link_role' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) AS row_key FROM user_link WHERE link_role IS NULL

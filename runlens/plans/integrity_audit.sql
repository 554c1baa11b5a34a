-- Union of every audit's (table, rule, row) violations.
SELECT table_name, rule, row_key FROM (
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
)
UNION
SELECT table_name, rule, row_key FROM (
SELECT 'users' AS table_name, 'enum:role' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, role AS value FROM users WHERE role IS NOT NULL AND role NOT IN ('Data Scientist', 'ML Engineer', 'Data Administrator', 'Surfer')
UNION
SELECT 'model' AS table_name, 'enum:category' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key, category AS value FROM model WHERE category IS NOT NULL AND category NOT IN ('Supervised Learning', 'Unsupervised Learning', 'Semi-Supervised Learning', 'Reinforcement Learning', 'Deep Learning', 'Other')
UNION
SELECT 'model' AS table_name, 'enum:problem_type' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key, problem_type AS value FROM model WHERE problem_type IS NOT NULL AND problem_type NOT IN ('Classification', 'Regression', 'Clustering', 'Object Detection', 'NLP', 'Computer Vision', 'Generative', 'Other')
UNION
SELECT 'model' AS table_name, 'enum:license_type' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key, license_type AS value FROM model WHERE license_type IS NOT NULL AND license_type NOT IN ('MIT', 'Apache-2.0', 'GPL-3.0', 'CC-BY-4.0', 'Proprietary', 'Other')
UNION
SELECT 'dataset' AS table_name, 'enum:status' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key, status AS value FROM dataset WHERE status IS NOT NULL AND status NOT IN ('Active', 'Deprecated', 'Draft')
UNION
SELECT 'model_version' AS table_name, 'enum:status' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key, status AS value FROM model_version WHERE status IS NOT NULL AND status NOT IN ('Staging', 'Production', 'Archived', 'Deprecated')
UNION
SELECT 'training_run' AS table_name, 'enum:status' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key, status AS value FROM training_run WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Running', 'Completed', 'Failed', 'Cancelled')
UNION
SELECT 'hyperparameter' AS table_name, 'enum:data_type' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) AS row_key, data_type AS value FROM hyperparameter WHERE data_type IS NOT NULL AND data_type NOT IN ('int', 'float', 'string', 'bool')
UNION
SELECT 'deployment' AS table_name, 'enum:status' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key, status AS value FROM deployment WHERE status IS NOT NULL AND status NOT IN ('Staging', 'Production', 'Failed', 'Retired', 'Rolled Back')
UNION
SELECT 'deployment' AS table_name, 'enum:environment' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key, environment AS value FROM deployment WHERE environment IS NOT NULL AND environment NOT IN ('Development', 'Staging', 'Production')
UNION
SELECT 'dataset_used' AS table_name, 'enum:split_type' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key, split_type AS value FROM dataset_used WHERE split_type IS NOT NULL AND split_type NOT IN ('Train', 'Validation', 'Test', 'Full')
UNION
SELECT 'user_link' AS table_name, 'enum:link_type' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) AS row_key, link_type AS value FROM user_link WHERE link_type IS NOT NULL AND link_type NOT IN ('model', 'dataset', 'deployment')
UNION
SELECT 'user_link', 'enum:link_role', concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')), link_role FROM user_link WHERE link_role IS NOT NULL AND NOT coalesce((link_type = 'model' AND link_role IN ('Owner', 'Editor', 'Viewer')) OR (link_type = 'dataset' AND link_role IN ('Creator', 'Curator', 'Annotator', 'Reviewer')) OR (link_type = 'deployment' AND link_role IN ('Owner', 'Operator', 'Observer')), false)
UNION
SELECT 'model_artifact', 'enum:file_types', row_key, value FROM (SELECT concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) AS row_key, unnest(file_types) AS value FROM model_artifact) WHERE value IS NOT NULL AND value NOT IN ('weights', 'config', 'script', 'tokenizer', 'onnx', 'checkpoint', 'log', 'other')
)
UNION
SELECT table_name, rule, row_key FROM (
SELECT 'evaluation_metric' AS table_name, 'range:recall' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key, CAST(recall AS VARCHAR) AS value FROM evaluation_metric WHERE recall < 0 OR recall > 1
UNION
SELECT 'evaluation_metric' AS table_name, 'range:accuracy' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key, CAST(accuracy AS VARCHAR) AS value FROM evaluation_metric WHERE accuracy < 0 OR accuracy > 1
UNION
SELECT 'evaluation_metric' AS table_name, 'range:precision_score' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key, CAST(precision_score AS VARCHAR) AS value FROM evaluation_metric WHERE precision_score < 0 OR precision_score > 1
UNION
SELECT 'evaluation_metric' AS table_name, 'range:f1_score' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) AS row_key, CAST(f1_score AS VARCHAR) AS value FROM evaluation_metric WHERE f1_score < 0 OR f1_score > 1
UNION
SELECT 'evaluation_metric', 'range:validation_loss', concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')), CAST(validation_loss AS VARCHAR) FROM evaluation_metric WHERE validation_loss < 0
UNION
SELECT 'model_artifact', 'range:file_size', concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')), CAST(file_size AS VARCHAR) FROM model_artifact WHERE file_size <= 0
)
UNION
SELECT table_name, rule, row_key FROM (
SELECT 'training_run' AS table_name, 'run_end_after_start' AS rule, run_id AS row_key FROM training_run WHERE end_time < start_time
UNION
SELECT 'deployment', 'retired_after_deployed', deployment_id FROM deployment WHERE retired_at < deployed_at
UNION
SELECT 'deployment', 'no_self_compare', deployment_id FROM deployment WHERE compared_with = deployment_id
)
UNION
SELECT table_name, rule, row_key FROM (
SELECT 'users' AS table_name, 'width:password_hash' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE length(password_hash) > 255
UNION
SELECT 'users' AS table_name, 'width:role' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE length(role) > 25
UNION
SELECT 'users' AS table_name, 'width:email' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE length(email) > 255
UNION
SELECT 'users' AS table_name, 'width:first_name' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE length(first_name) > 50
UNION
SELECT 'users' AS table_name, 'width:middle_name' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE length(middle_name) > 50
UNION
SELECT 'users' AS table_name, 'width:last_name' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key FROM users WHERE length(last_name) > 50
UNION
SELECT 'users', 'uuid:user_id', concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) FROM users WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'model' AS table_name, 'width:model_name' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE length(model_name) > 100
UNION
SELECT 'model' AS table_name, 'width:problem_type' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE length(problem_type) > 50
UNION
SELECT 'model' AS table_name, 'width:license_type' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE length(license_type) > 50
UNION
SELECT 'model' AS table_name, 'width:category' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) AS row_key FROM model WHERE length(category) > 50
UNION
SELECT 'model', 'uuid:model_id', concat_ws('|', coalesce(CAST(model_id AS VARCHAR), '')) FROM model WHERE model_id IS NOT NULL AND NOT regexp_full_match(model_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'dataset' AS table_name, 'width:dataset_name' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE length(dataset_name) > 100
UNION
SELECT 'dataset' AS table_name, 'width:status' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE length(status) > 20
UNION
SELECT 'dataset' AS table_name, 'width:source' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) AS row_key FROM dataset WHERE length(source) > 255
UNION
SELECT 'dataset', 'uuid:dataset_id', concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), '')) FROM dataset WHERE dataset_id IS NOT NULL AND NOT regexp_full_match(dataset_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'model_version' AS table_name, 'width:version_no' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE length(version_no) > 20
UNION
SELECT 'model_version' AS table_name, 'width:algorithm' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE length(algorithm) > 100
UNION
SELECT 'model_version' AS table_name, 'width:status' AS rule, concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM model_version WHERE length(status) > 50
UNION
SELECT 'model_version', 'uuid:model_id', concat_ws('|', coalesce(CAST(model_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) FROM model_version WHERE model_id IS NOT NULL AND NOT regexp_full_match(model_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'dataset_version' AS table_name, 'width:version_no' AS rule, concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_version WHERE length(version_no) > 20
UNION
SELECT 'dataset_version', 'uuid:dataset_id', concat_ws('|', coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) FROM dataset_version WHERE dataset_id IS NOT NULL AND NOT regexp_full_match(dataset_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'training_run' AS table_name, 'width:status' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key FROM training_run WHERE length(status) > 50
UNION
SELECT 'training_run' AS table_name, 'width:version_no' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) AS row_key FROM training_run WHERE length(version_no) > 20
UNION
SELECT 'training_run', 'uuid:run_id', concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) FROM training_run WHERE run_id IS NOT NULL AND NOT regexp_full_match(run_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'training_run', 'uuid:user_id', concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) FROM training_run WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'training_run', 'uuid:model_id', concat_ws('|', coalesce(CAST(run_id AS VARCHAR), '')) FROM training_run WHERE model_id IS NOT NULL AND NOT regexp_full_match(model_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'hyperparameter' AS table_name, 'width:parameter_name' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) AS row_key FROM hyperparameter WHERE length(parameter_name) > 100
UNION
SELECT 'hyperparameter' AS table_name, 'width:data_type' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) AS row_key FROM hyperparameter WHERE length(data_type) > 20
UNION
SELECT 'hyperparameter' AS table_name, 'width:value' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) AS row_key FROM hyperparameter WHERE length(value) > 255
UNION
SELECT 'hyperparameter', 'uuid:run_id', concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(parameter_name AS VARCHAR), '')) FROM hyperparameter WHERE run_id IS NOT NULL AND NOT regexp_full_match(run_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'evaluation_metric', 'uuid:run_id', concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(snapshot_id AS VARCHAR), '')) FROM evaluation_metric WHERE run_id IS NOT NULL AND NOT regexp_full_match(run_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'model_artifact', 'uuid:artifact_id', concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) FROM model_artifact WHERE artifact_id IS NOT NULL AND NOT regexp_full_match(artifact_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'model_artifact', 'uuid:user_id', concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) FROM model_artifact WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'model_artifact', 'uuid:run_id', concat_ws('|', coalesce(CAST(artifact_id AS VARCHAR), '')) FROM model_artifact WHERE run_id IS NOT NULL AND NOT regexp_full_match(run_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'deployment' AS table_name, 'width:status' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE length(status) > 50
UNION
SELECT 'deployment' AS table_name, 'width:environment' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE length(environment) > 50
UNION
SELECT 'deployment' AS table_name, 'width:version_number' AS rule, concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) AS row_key FROM deployment WHERE length(version_number) > 20
UNION
SELECT 'deployment', 'uuid:deployment_id', concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) FROM deployment WHERE deployment_id IS NOT NULL AND NOT regexp_full_match(deployment_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'deployment', 'uuid:model_id', concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) FROM deployment WHERE model_id IS NOT NULL AND NOT regexp_full_match(model_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'deployment', 'uuid:compared_with', concat_ws('|', coalesce(CAST(deployment_id AS VARCHAR), '')) FROM deployment WHERE compared_with IS NOT NULL AND NOT regexp_full_match(compared_with, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'dataset_used' AS table_name, 'width:version_no' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_used WHERE length(version_no) > 20
UNION
SELECT 'dataset_used' AS table_name, 'width:split_type' AS rule, concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) AS row_key FROM dataset_used WHERE length(split_type) > 20
UNION
SELECT 'dataset_used', 'uuid:run_id', concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) FROM dataset_used WHERE run_id IS NOT NULL AND NOT regexp_full_match(run_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'dataset_used', 'uuid:dataset_id', concat_ws('|', coalesce(CAST(run_id AS VARCHAR), ''), coalesce(CAST(dataset_id AS VARCHAR), ''), coalesce(CAST(version_no AS VARCHAR), '')) FROM dataset_used WHERE dataset_id IS NOT NULL AND NOT regexp_full_match(dataset_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'user_link' AS table_name, 'width:link_type' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) AS row_key FROM user_link WHERE length(link_type) > 20
UNION
SELECT 'user_link' AS table_name, 'width:link_role' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) AS row_key FROM user_link WHERE length(link_role) > 50
UNION
SELECT 'user_link', 'uuid:user_id', concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) FROM user_link WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
UNION
SELECT 'user_link', 'uuid:target_id', concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(link_type AS VARCHAR), ''), coalesce(CAST(target_id AS VARCHAR), '')) FROM user_link WHERE target_id IS NOT NULL AND NOT regexp_full_match(target_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
)
UNION
SELECT table_name, rule, row_key FROM (
SELECT 'users' AS table_name, 'unique:email' AS rule, user_id AS row_key, email AS value FROM (SELECT DISTINCT user_id, email FROM users WHERE email IS NOT NULL)
WHERE email IN (SELECT email FROM (SELECT DISTINCT user_id, email FROM users WHERE email IS NOT NULL) GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'model_artifact', 'unique:file_path', artifact_id, file_path FROM (SELECT DISTINCT artifact_id, file_path FROM model_artifact WHERE file_path IS NOT NULL)
WHERE file_path IN (SELECT file_path FROM (SELECT DISTINCT artifact_id, file_path FROM model_artifact WHERE file_path IS NOT NULL) GROUP BY file_path HAVING count(*) > 1)
)
UNION
SELECT table_name, rule, row_key FROM (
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
)
UNION
SELECT table_name, rule, row_key FROM (
SELECT 'users' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(user_id) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT user_id, password_hash, role, created_at, email, first_name, middle_name, last_name, count(*) AS n FROM users GROUP BY ALL) GROUP BY user_id HAVING sum(n) > 1
UNION ALL
SELECT 'model' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(model_id) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT model_id, model_name, description, problem_type, license_type, is_public, created_at, category, count(*) AS n FROM model GROUP BY ALL) GROUP BY model_id HAVING sum(n) > 1
UNION ALL
SELECT 'dataset' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(dataset_id) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT dataset_id, dataset_name, description, status, source, created_at, is_public, count(*) AS n FROM dataset GROUP BY ALL) GROUP BY dataset_id HAVING sum(n) > 1
UNION ALL
SELECT 'model_version' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(model_id) AS VARCHAR), ''), coalesce(CAST(any_value(version_no) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT model_id, version_no, algorithm, status, created_at, description, count(*) AS n FROM model_version GROUP BY ALL) GROUP BY model_id, version_no HAVING sum(n) > 1
UNION ALL
SELECT 'dataset_version' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(dataset_id) AS VARCHAR), ''), coalesce(CAST(any_value(version_no) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT dataset_id, version_no, changelog, num_rows, num_features, created_at, count(*) AS n FROM dataset_version GROUP BY ALL) GROUP BY dataset_id, version_no HAVING sum(n) > 1
UNION ALL
SELECT 'training_run' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(run_id) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT run_id, status, created_at, start_time, end_time, user_id, model_id, version_no, count(*) AS n FROM training_run GROUP BY ALL) GROUP BY run_id HAVING sum(n) > 1
UNION ALL
SELECT 'hyperparameter' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(run_id) AS VARCHAR), ''), coalesce(CAST(any_value(parameter_name) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT run_id, parameter_name, data_type, value, count(*) AS n FROM hyperparameter GROUP BY ALL) GROUP BY run_id, parameter_name HAVING sum(n) > 1
UNION ALL
SELECT 'evaluation_metric' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(run_id) AS VARCHAR), ''), coalesce(CAST(any_value(snapshot_id) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT run_id, snapshot_id, recall, accuracy, recorded_at, validation_loss, precision_score, f1_score, count(*) AS n FROM evaluation_metric GROUP BY ALL) GROUP BY run_id, snapshot_id HAVING sum(n) > 1
UNION ALL
SELECT 'model_artifact' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(artifact_id) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT artifact_id, user_id, run_id, file_size, file_path, uploaded_at, file_types, count(*) AS n FROM model_artifact GROUP BY ALL) GROUP BY artifact_id HAVING sum(n) > 1
UNION ALL
SELECT 'deployment' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(deployment_id) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT deployment_id, deployed_at, status, retired_at, server_info, environment, model_id, version_number, compared_with, count(*) AS n FROM deployment GROUP BY ALL) GROUP BY deployment_id HAVING sum(n) > 1
UNION ALL
SELECT 'dataset_used' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(run_id) AS VARCHAR), ''), coalesce(CAST(any_value(dataset_id) AS VARCHAR), ''), coalesce(CAST(any_value(version_no) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT run_id, dataset_id, version_no, split_type, count(*) AS n FROM dataset_used GROUP BY ALL) GROUP BY run_id, dataset_id, version_no HAVING sum(n) > 1
UNION ALL
SELECT 'user_link' AS table_name, CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_row' END AS rule,
  concat_ws('|', coalesce(CAST(any_value(user_id) AS VARCHAR), ''), coalesce(CAST(any_value(link_type) AS VARCHAR), ''), coalesce(CAST(any_value(target_id) AS VARCHAR), '')) AS row_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT user_id, link_type, target_id, link_role, count(*) AS n FROM user_link GROUP BY ALL) GROUP BY user_id, link_type, target_id HAVING sum(n) > 1
)

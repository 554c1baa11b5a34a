-- Over-wide text and non-canonical ids.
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

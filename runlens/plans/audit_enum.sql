-- Values outside each column's declared list.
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

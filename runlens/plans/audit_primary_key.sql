-- Key values held by more than one row.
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

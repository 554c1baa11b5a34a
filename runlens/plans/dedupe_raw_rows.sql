-- Rows in, distinct rows out and removed copies per table.
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS rows_out, (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS removed
UNION ALL
SELECT 'model' AS table_name, (SELECT count(*) FROM model) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM model)) AS rows_out, (SELECT count(*) FROM model) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model)) AS removed
UNION ALL
SELECT 'dataset' AS table_name, (SELECT count(*) FROM dataset) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM dataset)) AS rows_out, (SELECT count(*) FROM dataset) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dataset)) AS removed
UNION ALL
SELECT 'model_version' AS table_name, (SELECT count(*) FROM model_version) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM model_version)) AS rows_out, (SELECT count(*) FROM model_version) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model_version)) AS removed
UNION ALL
SELECT 'dataset_version' AS table_name, (SELECT count(*) FROM dataset_version) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM dataset_version)) AS rows_out, (SELECT count(*) FROM dataset_version) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dataset_version)) AS removed
UNION ALL
SELECT 'training_run' AS table_name, (SELECT count(*) FROM training_run) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM training_run)) AS rows_out, (SELECT count(*) FROM training_run) - (SELECT count(*) FROM (SELECT DISTINCT * FROM training_run)) AS removed
UNION ALL
SELECT 'hyperparameter' AS table_name, (SELECT count(*) FROM hyperparameter) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM hyperparameter)) AS rows_out, (SELECT count(*) FROM hyperparameter) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hyperparameter)) AS removed
UNION ALL
SELECT 'evaluation_metric' AS table_name, (SELECT count(*) FROM evaluation_metric) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM evaluation_metric)) AS rows_out, (SELECT count(*) FROM evaluation_metric) - (SELECT count(*) FROM (SELECT DISTINCT * FROM evaluation_metric)) AS removed
UNION ALL
SELECT 'model_artifact' AS table_name, (SELECT count(*) FROM model_artifact) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM model_artifact)) AS rows_out, (SELECT count(*) FROM model_artifact) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model_artifact)) AS removed
UNION ALL
SELECT 'deployment' AS table_name, (SELECT count(*) FROM deployment) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM deployment)) AS rows_out, (SELECT count(*) FROM deployment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deployment)) AS removed
UNION ALL
SELECT 'dataset_used' AS table_name, (SELECT count(*) FROM dataset_used) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM dataset_used)) AS rows_out, (SELECT count(*) FROM dataset_used) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dataset_used)) AS removed
UNION ALL
SELECT 'user_link' AS table_name, (SELECT count(*) FROM user_link) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_link)) AS rows_out, (SELECT count(*) FROM user_link) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_link)) AS removed

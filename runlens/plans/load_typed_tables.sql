-- Rows read and declared columns per table.
SELECT 'users' AS table_name, count(*) AS rows_read, CAST(8 AS INTEGER) AS column_count FROM users
UNION ALL
SELECT 'model' AS table_name, count(*) AS rows_read, CAST(8 AS INTEGER) AS column_count FROM model
UNION ALL
SELECT 'dataset' AS table_name, count(*) AS rows_read, CAST(7 AS INTEGER) AS column_count FROM dataset
UNION ALL
SELECT 'model_version' AS table_name, count(*) AS rows_read, CAST(6 AS INTEGER) AS column_count FROM model_version
UNION ALL
SELECT 'dataset_version' AS table_name, count(*) AS rows_read, CAST(6 AS INTEGER) AS column_count FROM dataset_version
UNION ALL
SELECT 'training_run' AS table_name, count(*) AS rows_read, CAST(8 AS INTEGER) AS column_count FROM training_run
UNION ALL
SELECT 'hyperparameter' AS table_name, count(*) AS rows_read, CAST(4 AS INTEGER) AS column_count FROM hyperparameter
UNION ALL
SELECT 'evaluation_metric' AS table_name, count(*) AS rows_read, CAST(8 AS INTEGER) AS column_count FROM evaluation_metric
UNION ALL
SELECT 'model_artifact' AS table_name, count(*) AS rows_read, CAST(7 AS INTEGER) AS column_count FROM model_artifact
UNION ALL
SELECT 'deployment' AS table_name, count(*) AS rows_read, CAST(9 AS INTEGER) AS column_count FROM deployment
UNION ALL
SELECT 'dataset_used' AS table_name, count(*) AS rows_read, CAST(4 AS INTEGER) AS column_count FROM dataset_used
UNION ALL
SELECT 'user_link' AS table_name, count(*) AS rows_read, CAST(4 AS INTEGER) AS column_count FROM user_link

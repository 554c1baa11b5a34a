-- Scores outside [0, 1], negative losses, non-positive sizes.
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

-- Row counts before and after failed and cancelled runs go with all that belongs to them.
WITH gone AS (SELECT run_id FROM training_run WHERE status IN ('Failed', 'Cancelled') AND run_id IS NOT NULL),
c AS (
  SELECT 'training_run' AS table_name, count(*) AS n, count(*) FILTER (run_id IN (FROM gone)) AS k FROM training_run
  UNION ALL SELECT 'hyperparameter', count(*), count(*) FILTER (run_id IN (FROM gone)) FROM hyperparameter
  UNION ALL SELECT 'evaluation_metric', count(*), count(*) FILTER (run_id IN (FROM gone)) FROM evaluation_metric
  UNION ALL SELECT 'model_artifact', count(*), count(*) FILTER (run_id IN (FROM gone)) FROM model_artifact
  UNION ALL SELECT 'dataset_used', count(*), count(*) FILTER (run_id IN (FROM gone)) FROM dataset_used)
SELECT table_name, n AS rows_before, k AS rows_deleted, n - k AS rows_after FROM c

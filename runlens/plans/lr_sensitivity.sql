-- Final metrics of completed runs against their learning rate, malformed rates skipped.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
runs AS (SELECT DISTINCT * FROM training_run),
hp AS (SELECT DISTINCT * FROM hyperparameter),
lr AS (
  SELECT run_id, CAST(trim(value) AS DECIMAL(38,18)) AS lr FROM hp
  WHERE parameter_name = 'learning_rate' AND data_type = 'float'
    AND regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
fin AS (
  SELECT * FROM (SELECT em.*, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_id DESC) AS rn FROM em)
  WHERE rn = 1
)
SELECT m.model_name, mv.algorithm, CAST(round(lr.lr, 6) AS DECIMAL(38,6)) AS learning_rate,
  fin.f1_score AS final_f1, fin.accuracy AS final_accuracy, fin.validation_loss AS final_vloss,
  CASE WHEN lr.lr < 0.001 THEN 'very_low' WHEN lr.lr < 0.01 THEN 'low' WHEN lr.lr < 0.05 THEN 'medium'
       WHEN lr.lr < 0.1 THEN 'high' ELSE 'very_high' END AS lr_bucket
FROM lr
JOIN runs r ON r.run_id = lr.run_id AND r.status = 'Completed'
JOIN model_version mv ON mv.model_id = r.model_id AND mv.version_no = r.version_no
JOIN model m ON m.model_id = r.model_id
JOIN fin ON fin.run_id = lr.run_id

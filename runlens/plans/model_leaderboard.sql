-- Best completed snapshot per model (ties kept), ranked across models by F1.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
runs AS (SELECT DISTINCT * FROM training_run),
cs AS (
  SELECT e.*, r.model_id, r.version_no, r.user_id, m.model_name, m.category, m.problem_type, mv.algorithm
  FROM em e
  JOIN runs r ON r.run_id = e.run_id AND r.status = 'Completed'
  JOIN model_version mv ON mv.model_id = r.model_id AND mv.version_no = r.version_no
  JOIN model m ON m.model_id = r.model_id
),
kept AS (
  SELECT * FROM (SELECT cs.*, max(f1_score) OVER (PARTITION BY model_id) AS mx FROM cs) WHERE f1_score = mx
)
SELECT model_name, category, problem_type, version_no AS best_version, algorithm AS best_algorithm,
  f1_score AS best_f1, accuracy AS best_accuracy, precision_score AS best_precision, recall AS best_recall,
  CAST(rank() OVER (ORDER BY f1_score DESC) AS INTEGER) AS global_rank
FROM kept

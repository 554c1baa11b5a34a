-- Mean metrics of completed runs per training dataset version (names merge).
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
runs AS (SELECT DISTINCT * FROM training_run),
cs AS (
  SELECT e.*, r.model_id, r.version_no, r.user_id, m.model_name, m.category, m.problem_type, mv.algorithm
  FROM em e
  JOIN runs r ON r.run_id = e.run_id AND r.status = 'Completed'
  JOIN model_version mv ON mv.model_id = r.model_id AND mv.version_no = r.version_no
  JOIN model m ON m.model_id = r.model_id
),
du AS (SELECT DISTINCT * FROM dataset_used)
SELECT d.dataset_name, du.version_no AS dataset_version, dv.num_rows, dv.num_features, du.split_type,
  cs.model_name, cs.algorithm,
  CAST(CAST(CASE WHEN count(cs.f1_score) = 0 THEN NULL WHEN sum(CAST(cs.f1_score * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(cs.f1_score * 10000 AS HUGEINT)) + count(cs.f1_score)) // (2 * count(cs.f1_score))) ELSE (2 * sum(CAST(cs.f1_score * 10000 AS HUGEINT)) + count(cs.f1_score)) // (2 * count(cs.f1_score)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_f1,
  CAST(CAST(CASE WHEN count(cs.accuracy) = 0 THEN NULL WHEN sum(CAST(cs.accuracy * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(cs.accuracy * 10000 AS HUGEINT)) + count(cs.accuracy)) // (2 * count(cs.accuracy))) ELSE (2 * sum(CAST(cs.accuracy * 10000 AS HUGEINT)) + count(cs.accuracy)) // (2 * count(cs.accuracy)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_accuracy,
  CAST(CAST(CASE WHEN count(cs.validation_loss) = 0 THEN NULL WHEN sum(CAST(cs.validation_loss * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(cs.validation_loss * 10000 AS HUGEINT)) + count(cs.validation_loss)) // (2 * count(cs.validation_loss))) ELSE (2 * sum(CAST(cs.validation_loss * 10000 AS HUGEINT)) + count(cs.validation_loss)) // (2 * count(cs.validation_loss)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_vloss,
  count(DISTINCT cs.run_id) AS runs_using_this_dataset
FROM du
JOIN dataset_version dv ON dv.dataset_id = du.dataset_id AND dv.version_no = du.version_no
JOIN dataset d ON d.dataset_id = du.dataset_id
JOIN cs ON cs.run_id = du.run_id
WHERE du.split_type = 'Train'
GROUP BY 1, 2, 3, 4, 5, 6, 7

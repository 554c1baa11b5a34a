-- F1 distribution of completed snapshots per category and problem type.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
runs AS (SELECT DISTINCT * FROM training_run),
cs AS (
  SELECT e.*, r.model_id, r.version_no, r.user_id, m.model_name, m.category, m.problem_type, mv.algorithm
  FROM em e
  JOIN runs r ON r.run_id = e.run_id AND r.status = 'Completed'
  JOIN model_version mv ON mv.model_id = r.model_id AND mv.version_no = r.version_no
  JOIN model m ON m.model_id = r.model_id
)
SELECT category, problem_type,
  count(DISTINCT run_id) AS total_runs,
  count(DISTINCT model_id) AS model_count,
  CAST(CAST(CASE WHEN count(accuracy) = 0 THEN NULL WHEN sum(CAST(accuracy * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(accuracy * 10000 AS HUGEINT)) + count(accuracy)) // (2 * count(accuracy))) ELSE (2 * sum(CAST(accuracy * 10000 AS HUGEINT)) + count(accuracy)) // (2 * count(accuracy)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_accuracy,
  CAST(CAST(CASE WHEN count(f1_score) = 0 THEN NULL WHEN sum(CAST(f1_score * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score))) ELSE (2 * sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_f1,
  CAST(CAST(CASE WHEN count(validation_loss) = 0 THEN NULL WHEN sum(CAST(validation_loss * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss))) ELSE (2 * sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_vloss,
  CAST(round(CAST(stddev_samp(CAST(f1_score AS DOUBLE)) AS DECIMAL(30,10)), 4) AS DOUBLE) AS f1_std_dev,
  min(f1_score) AS min_f1,
  max(f1_score) AS max_f1,
  CAST(CAST(CASE WHEN quantile_cont(CAST(f1_score * 10000 AS DOUBLE), 0.5) < 0
            THEN -((CAST(-2 * quantile_cont(CAST(f1_score * 10000 AS DOUBLE), 0.5) AS HUGEINT) + 1) // 2)
            ELSE (CAST(2 * quantile_cont(CAST(f1_score * 10000 AS DOUBLE), 0.5) AS HUGEINT) + 1) // 2 END
       AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS median_f1
FROM cs
GROUP BY category, problem_type

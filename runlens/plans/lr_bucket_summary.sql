-- Failure rate and mean final F1 per learning-rate bucket.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric), hp AS (SELECT DISTINCT * FROM hyperparameter),
runs AS (SELECT DISTINCT * FROM training_run),
fin AS (SELECT run_id, f1_score FROM (SELECT em.*, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_id DESC) AS rn FROM em) WHERE rn = 1),
lr AS (SELECT run_id, CAST(trim(value) AS DECIMAL(38,18)) AS lr FROM hp
       WHERE parameter_name = 'learning_rate' AND data_type = 'float' AND regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
j AS (SELECT lr.run_id, r.status, fin.f1_score,
        CASE WHEN lr.lr < 0.001 THEN 'very_low' WHEN lr.lr < 0.01 THEN 'low' WHEN lr.lr < 0.05 THEN 'medium'
             WHEN lr.lr < 0.1 THEN 'high' ELSE 'very_high' END AS lr_bucket
      FROM lr JOIN runs r ON r.run_id = lr.run_id LEFT JOIN fin ON fin.run_id = lr.run_id)
SELECT lr_bucket, count(DISTINCT run_id) AS runs,
  count(DISTINCT CASE WHEN status IN ('Completed', 'Failed') THEN run_id END) AS finished,
  count(DISTINCT CASE WHEN status = 'Failed' THEN run_id END) AS failed,
  count(DISTINCT CASE WHEN status = 'Failed' THEN run_id END) / nullif(count(DISTINCT CASE WHEN status IN ('Completed', 'Failed') THEN run_id END), 0) AS failure_rate,
  CAST(CAST(CASE WHEN count(CASE WHEN status = 'Completed' THEN f1_score END) = 0 THEN NULL WHEN sum(CAST(CASE WHEN status = 'Completed' THEN f1_score END * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(CASE WHEN status = 'Completed' THEN f1_score END * 10000 AS HUGEINT)) + count(CASE WHEN status = 'Completed' THEN f1_score END)) // (2 * count(CASE WHEN status = 'Completed' THEN f1_score END))) ELSE (2 * sum(CAST(CASE WHEN status = 'Completed' THEN f1_score END * 10000 AS HUGEINT)) + count(CASE WHEN status = 'Completed' THEN f1_score END)) // (2 * count(CASE WHEN status = 'Completed' THEN f1_score END)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS mean_final_f1
FROM j GROUP BY lr_bucket

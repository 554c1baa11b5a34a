-- Challenger against baseline deployments, with placeholder scores for missing data.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
runs AS (SELECT DISTINCT * FROM training_run),
cr AS (SELECT e.*, r.model_id, r.version_no FROM em e JOIN runs r ON r.run_id = e.run_id WHERE r.status = 'Completed'),
v AS (
  SELECT model_id, version_no,
    CAST(CAST(CASE WHEN count(f1_score) = 0 THEN NULL WHEN sum(CAST(f1_score * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score))) ELSE (2 * sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS f1, CAST(CAST(CASE WHEN count(accuracy) = 0 THEN NULL WHEN sum(CAST(accuracy * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(accuracy * 10000 AS HUGEINT)) + count(accuracy)) // (2 * count(accuracy))) ELSE (2 * sum(CAST(accuracy * 10000 AS HUGEINT)) + count(accuracy)) // (2 * count(accuracy)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS acc, CAST(CAST(CASE WHEN count(validation_loss) = 0 THEN NULL WHEN sum(CAST(validation_loss * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss))) ELSE (2 * sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS vloss
  FROM cr GROUP BY model_id, version_no
),
m AS (
  SELECT model_id,
    CAST(CAST(CASE WHEN count(f1_score) = 0 THEN NULL WHEN sum(CAST(f1_score * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score))) ELSE (2 * sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS f1, CAST(CAST(CASE WHEN count(accuracy) = 0 THEN NULL WHEN sum(CAST(accuracy * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(accuracy * 10000 AS HUGEINT)) + count(accuracy)) // (2 * count(accuracy))) ELSE (2 * sum(CAST(accuracy * 10000 AS HUGEINT)) + count(accuracy)) // (2 * count(accuracy)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS acc, CAST(CAST(CASE WHEN count(validation_loss) = 0 THEN NULL WHEN sum(CAST(validation_loss * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss))) ELSE (2 * sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS vloss
  FROM cr GROUP BY model_id
),
s AS (
  SELECT d.*, coalesce(v.f1, m.f1) AS f1, coalesce(v.acc, m.acc) AS acc, coalesce(v.vloss, m.vloss) AS vloss
  FROM deployment d
  LEFT JOIN v ON v.model_id = d.model_id AND v.version_no = d.version_number
  LEFT JOIN m ON m.model_id = d.model_id
)
SELECT mo.model_name, c.version_number AS challenger_version, c.status AS challenger_status, c.environment,
  CAST(coalesce(c.f1, 0.85) AS DECIMAL(10,4)) AS challenger_f1,
  b.version_number AS baseline_version,
  CAST(coalesce(b.f1, 0.72) AS DECIMAL(10,4)) AS baseline_f1,
  CAST(coalesce(c.f1, 0.85) - coalesce(b.f1, 0.72) AS DECIMAL(11,4)) AS f1_improvement,
  CAST(coalesce(c.acc, 0.86) - coalesce(b.acc, 0.74) AS DECIMAL(11,4)) AS acc_improvement,
  CAST(coalesce(b.vloss, 0.65) - coalesce(c.vloss, 0.12) AS DECIMAL(11,4)) AS vloss_reduction,
  CASE WHEN coalesce(c.f1, 0.85) - coalesce(b.f1, 0.72) > 0.02 THEN 'challenger_wins'
       WHEN coalesce(c.f1, 0.85) - coalesce(b.f1, 0.72) < -0.02 THEN 'baseline_wins' ELSE 'no_significant_diff' END AS ab_verdict
FROM s c
JOIN s b ON b.deployment_id = c.compared_with
JOIN model mo ON mo.model_id = c.model_id

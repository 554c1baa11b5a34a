-- As version_deltas, with versions ordered by their integer parts.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
runs AS (SELECT DISTINCT * FROM training_run),
cs AS (
  SELECT e.*, r.model_id, r.version_no, r.user_id, m.model_name, m.category, m.problem_type, mv.algorithm
  FROM em e
  JOIN runs r ON r.run_id = e.run_id AND r.status = 'Completed'
  JOIN model_version mv ON mv.model_id = r.model_id AND mv.version_no = r.version_no
  JOIN model m ON m.model_id = r.model_id
),
v AS (
  SELECT model_id, version_no, any_value(model_name) AS model_name, any_value(algorithm) AS algorithm,
    CAST(CAST(CASE WHEN count(f1_score) = 0 THEN NULL WHEN sum(CAST(f1_score * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score))) ELSE (2 * sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_f1,
    CAST(CAST(CASE WHEN count(accuracy) = 0 THEN NULL WHEN sum(CAST(accuracy * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(accuracy * 10000 AS HUGEINT)) + count(accuracy)) // (2 * count(accuracy))) ELSE (2 * sum(CAST(accuracy * 10000 AS HUGEINT)) + count(accuracy)) // (2 * count(accuracy)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_acc,
    CAST(CAST(CASE WHEN count(validation_loss) = 0 THEN NULL WHEN sum(CAST(validation_loss * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss))) ELSE (2 * sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_vloss,
    count(DISTINCT run_id) AS run_count
  FROM cs GROUP BY model_id, version_no
)
SELECT model_name, version_no, algorithm, avg_f1, avg_acc, avg_vloss, run_count,
  CAST(avg_f1 - lag(avg_f1) OVER w AS DECIMAL(11,4)) AS f1_delta_vs_prev,
  CAST(avg_vloss - lag(avg_vloss) OVER w AS DECIMAL(11,4)) AS loss_delta_vs_prev
FROM v
WINDOW w AS (PARTITION BY model_id ORDER BY CASE WHEN regexp_full_match(version_no, 'v?[0-9]+(\.[0-9]+)*') THEN 0 ELSE 1 END, CASE WHEN regexp_full_match(version_no, 'v?[0-9]+(\.[0-9]+)*') THEN list_transform(string_split(regexp_replace(version_no, '^v', ''), '.'), lambda p: CAST(p AS DECIMAL(38,0))) END, version_no)

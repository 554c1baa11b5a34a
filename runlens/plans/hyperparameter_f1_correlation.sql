-- Spearman's rank correlation of every numeric hyperparameter with final F1, per algorithm.
WITH hp AS (SELECT DISTINCT run_id, parameter_name, CAST(trim(value) AS DOUBLE) AS v FROM hyperparameter
            WHERE data_type IN ('int', 'float') AND regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
fin AS (SELECT run_id, arg_max(f1_score, snapshot_id) AS f1 FROM evaluation_metric GROUP BY run_id),
j AS (SELECT algorithm, parameter_name, v, f1 FROM (SELECT DISTINCT * FROM training_run WHERE status = 'Completed') r
      JOIN fin USING (run_id) JOIN hp USING (run_id) JOIN model_version m ON m.model_id = r.model_id AND m.version_no = r.version_no),
ranked AS (SELECT algorithm, parameter_name,
             2 * rank() OVER (g ORDER BY v) + count(*) OVER (PARTITION BY algorithm, parameter_name, v) - count(*) OVER g - 2 AS x,
             2 * rank() OVER (g ORDER BY f1) + count(*) OVER (PARTITION BY algorithm, parameter_name, f1) - count(*) OVER g - 2 AS y
           FROM j WINDOW g AS (PARTITION BY algorithm, parameter_name)),
sums AS (SELECT algorithm, parameter_name, count(*) AS runs, sum(x * y) AS xy, sum(x * x) AS xx, sum(y * y) AS yy
         FROM ranked GROUP BY ALL)
SELECT algorithm, parameter_name, runs,
  CASE WHEN xx > 0 AND yy > 0 THEN CAST(xy AS DOUBLE) / (sqrt(CAST(xx AS DOUBLE)) * sqrt(CAST(yy AS DOUBLE))) END AS rank_correlation
FROM sums

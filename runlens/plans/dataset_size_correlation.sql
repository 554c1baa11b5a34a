-- Correlation and slope of F1 on log10(training rows) per problem type.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric), runs AS (SELECT DISTINCT * FROM training_run),
du AS (SELECT DISTINCT * FROM dataset_used),
p AS (SELECT m.problem_type, log10(CAST(dv.num_rows AS DOUBLE)) AS x, CAST(e.f1_score AS DOUBLE) AS y
      FROM em e JOIN runs r ON r.run_id = e.run_id AND r.status = 'Completed'
      JOIN model m ON m.model_id = r.model_id
      JOIN du ON du.run_id = e.run_id AND du.split_type = 'Train'
      JOIN dataset_version dv ON dv.dataset_id = du.dataset_id AND dv.version_no = du.version_no
      WHERE dv.num_rows > 0)
SELECT problem_type, count(*) AS pairs,
  CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson_r,
  CASE WHEN var_samp(x) > 0 THEN regr_slope(y, x) END AS slope
FROM p GROUP BY problem_type HAVING count(*) >= 3

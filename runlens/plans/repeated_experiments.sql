-- Configurations trained by two or more completed runs, with the spread of their final F1.
WITH runs AS (SELECT DISTINCT * FROM training_run WHERE status = 'Completed'),
fin AS (SELECT run_id, max_by(f1_score, snapshot_id) AS f1 FROM evaluation_metric GROUP BY run_id),
par AS (SELECT run_id, string_agg(pair, chr(10) ORDER BY pair) AS parameters FROM (
          SELECT DISTINCT run_id, parameter_name || '=' || CASE
            WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(CAST(trim(value) AS DOUBLE) AS VARCHAR) ELSE coalesce(value, '<null>') END AS pair
          FROM hyperparameter WHERE parameter_name <> 'random_state') GROUP BY run_id),
uses AS (SELECT run_id, string_agg(used, chr(10) ORDER BY used) AS used FROM (
          SELECT DISTINCT run_id, concat_ws('|', dataset_id, version_no, coalesce(split_type, '<null>')) AS used
          FROM dataset_used) GROUP BY run_id)
SELECT arg_min(r.run_id, (coalesce(start_time, TIMESTAMP '9999-01-01'), r.run_id)) AS first_run_id, model_id, version_no,
  count(*) AS runs, min(f1) AS min_final_f1, max(f1) AS max_final_f1, CAST(max(f1) - min(f1) AS DECIMAL(6,4)) AS f1_spread
FROM runs r JOIN fin USING (run_id) JOIN par USING (run_id) LEFT JOIN uses USING (run_id)
GROUP BY model_id, version_no, parameters, used HAVING count(*) > 1

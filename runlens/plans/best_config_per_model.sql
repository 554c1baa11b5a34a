-- Hyperparameters of each model's best completed run by final snapshot F1.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric), hp AS (SELECT DISTINCT * FROM hyperparameter),
fin AS (SELECT run_id, f1_score FROM (SELECT em.*, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_id DESC) AS rn FROM em) WHERE rn = 1),
c AS (SELECT DISTINCT r.run_id, r.model_id, fin.f1_score FROM training_run r JOIN fin ON fin.run_id = r.run_id WHERE r.status = 'Completed'),
b AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY model_id ORDER BY f1_score DESC, run_id) AS rn FROM c) WHERE rn = 1)
SELECT b.model_id, b.run_id, b.f1_score AS final_f1,
  (SELECT CAST(trim(value) AS DECIMAL(38,18)) FROM hp WHERE hp.run_id = b.run_id AND parameter_name = 'learning_rate'
     AND regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS learning_rate,
  (SELECT CAST(value AS BIGINT) FROM hp WHERE hp.run_id = b.run_id AND parameter_name = 'batch_size'
     AND regexp_full_match(value, '[0-9]+')) AS batch_size,
  (SELECT value FROM hp WHERE hp.run_id = b.run_id AND parameter_name = 'optimizer') AS optimizer
FROM b

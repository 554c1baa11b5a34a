-- One wide row per run of the known hyperparameter names.
WITH hp AS (SELECT DISTINCT * FROM hyperparameter)
SELECT run_id,
  max(CASE WHEN parameter_name = 'learning_rate' THEN value END) AS learning_rate,
  max(CASE WHEN parameter_name = 'batch_size' THEN value END) AS batch_size,
  max(CASE WHEN parameter_name = 'optimizer' THEN value END) AS optimizer,
  max(CASE WHEN parameter_name = 'epochs' THEN value END) AS epochs,
  max(CASE WHEN parameter_name = 'dropout' THEN value END) AS dropout,
  max(CASE WHEN parameter_name = 'weight_decay' THEN value END) AS weight_decay,
  max(CASE WHEN parameter_name = 'early_stop' THEN value END) AS early_stop,
  max(CASE WHEN parameter_name = 'random_state' THEN value END) AS random_state
FROM hp GROUP BY run_id

-- Models without a completed run in the last 180 days of data, or never.
WITH t AS (SELECT max(start_time) AS t FROM training_run),
l AS (SELECT model_id, max(start_time) AS last_completed FROM training_run WHERE status = 'Completed' GROUP BY model_id)
SELECT m.model_id, m.model_name, l.last_completed,
  CASE WHEN l.last_completed IS NULL THEN 'never_trained' ELSE 'stale' END AS state
FROM model m LEFT JOIN l ON l.model_id = m.model_id, t
WHERE l.last_completed IS NULL OR l.last_completed < t.t - INTERVAL 180 DAYS

-- Each user's training activity per start month.
WITH r AS (SELECT DISTINCT * FROM training_run WHERE user_id IS NOT NULL)
SELECT user_id, strftime(start_time, '%Y-%m') AS year_month, count(DISTINCT run_id) AS runs,
  count(DISTINCT CASE WHEN status = 'Completed' THEN run_id END) AS completed, count(DISTINCT model_id) AS models
FROM r GROUP BY ALL

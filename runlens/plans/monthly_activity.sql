-- Run outcomes, success rate, active users and models per start month.
WITH runs AS (SELECT DISTINCT * FROM training_run),
g AS (
  SELECT strftime(start_time, '%Y-%m') AS year_month, count(*) AS total_runs,
    count(*) FILTER (WHERE status = 'Completed') AS completed,
    count(*) FILTER (WHERE status = 'Failed') AS failed,
    count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT model_id) AS models_trained
  FROM runs GROUP BY 1
)
SELECT year_month, total_runs, completed, failed, cancelled,
  CAST(CAST((2000 * CAST(completed AS HUGEINT) + total_runs) // (2 * total_runs) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(5,1))
    AS success_rate_pct,
  active_users, models_trained
FROM g

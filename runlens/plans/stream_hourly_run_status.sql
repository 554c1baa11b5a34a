-- Distinct runs per start hour and status.
SELECT date_trunc('hour', start_time) AS window_start, date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
  status, count(DISTINCT run_id) AS runs
FROM training_run GROUP BY ALL

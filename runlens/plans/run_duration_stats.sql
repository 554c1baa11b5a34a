-- Duration of completed runs per model version.
WITH r AS (SELECT DISTINCT * FROM training_run
           WHERE status = 'Completed' AND end_time IS NOT NULL AND end_time >= start_time)
SELECT model_id, version_no, count(DISTINCT run_id) AS completed_runs,
  avg((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS mean_minutes,
  quantile_cont((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0, 0.5) AS median_minutes,
  max((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS max_minutes
FROM r GROUP BY model_id, version_no

-- Runs still pending or running more than seven days before the latest start.
WITH t AS (SELECT max(start_time) AS t FROM training_run)
SELECT DISTINCT run_id, status, start_time, CAST(floor((epoch_us(t.t) - epoch_us(start_time)) / 86400000000.0) AS BIGINT) AS age_days
FROM training_run, t
WHERE status IN ('Pending', 'Running') AND start_time < t.t - INTERVAL 7 DAYS

-- Completed runs without any evaluation snapshot.
SELECT DISTINCT run_id, model_id, version_no, user_id, start_time FROM training_run
WHERE status = 'Completed' AND run_id NOT IN (SELECT run_id FROM evaluation_metric WHERE run_id IS NOT NULL)

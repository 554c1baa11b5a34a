-- Every distinct completed snapshot with its run, version and model attributes.
SELECT DISTINCT e.run_id, e.snapshot_id, r.model_id, r.version_no, r.user_id, m.model_name, m.category, m.problem_type,
  mv.algorithm, e.f1_score, e.accuracy, e.precision_score, e.recall, e.validation_loss, e.recorded_at
FROM evaluation_metric e
JOIN training_run r ON r.run_id = e.run_id AND r.status = 'Completed'
JOIN model_version mv ON mv.model_id = r.model_id AND mv.version_no = r.version_no
JOIN model m ON m.model_id = r.model_id

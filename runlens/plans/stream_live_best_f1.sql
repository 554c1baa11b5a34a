-- Best completed F1 per model over every distinct snapshot.
WITH s AS (SELECT DISTINCT e.run_id, e.snapshot_id, e.f1_score, r.model_id FROM evaluation_metric e
           JOIN (SELECT DISTINCT run_id, model_id FROM training_run WHERE status = 'Completed') r ON r.run_id = e.run_id)
SELECT model_id, arg_min(f1_score, (-f1_score, run_id, snapshot_id)) AS best_f1,
  arg_min(run_id, (-f1_score, run_id, snapshot_id)) AS best_run_id,
  arg_min(snapshot_id, (-f1_score, run_id, snapshot_id)) AS best_snapshot_id,
  count(*) AS snapshots
FROM s GROUP BY model_id

-- Lowest-loss snapshot per run and how many snapshots followed it.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
r AS (SELECT em.*, row_number() OVER (PARTITION BY run_id ORDER BY validation_loss, snapshot_id) AS rn,
        max(snapshot_id) OVER (PARTITION BY run_id) AS last_snapshot_id FROM em)
SELECT b.run_id, b.snapshot_id AS best_snapshot_id, b.validation_loss AS best_loss, b.f1_score AS best_f1,
  b.last_snapshot_id,
  (SELECT count(*) FROM em e WHERE e.run_id = b.run_id AND e.snapshot_id > b.snapshot_id) AS snapshots_after_best
FROM r b WHERE rn = 1

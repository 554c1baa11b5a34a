-- Highest-numbered snapshot of every run, with the run's snapshot count.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric)
SELECT run_id, snapshot_id, f1_score, accuracy, validation_loss, recorded_at, snapshot_count FROM (
  SELECT em.*, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_id DESC) AS rn,
    count(*) OVER (PARTITION BY run_id) AS snapshot_count FROM em
) WHERE rn = 1

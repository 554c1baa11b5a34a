-- Change in F1 and loss from each run's previous snapshot.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric)
SELECT run_id, snapshot_id, f1_score, validation_loss,
  CAST(f1_score - lag(f1_score) OVER w AS DECIMAL(6,4)) AS f1_delta,
  CAST(validation_loss - lag(validation_loss) OVER w AS DECIMAL(11,4)) AS loss_delta
FROM em WINDOW w AS (PARTITION BY run_id ORDER BY snapshot_id)

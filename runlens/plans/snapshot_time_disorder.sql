-- Runs whose snapshot numbers and recording times disagree in order.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
p AS (SELECT run_id, snapshot_id, recorded_at,
        lag(recorded_at) OVER (PARTITION BY run_id ORDER BY snapshot_id) AS prev FROM em)
SELECT run_id, count(DISTINCT snapshot_id) AS snapshots,
  count(*) FILTER (WHERE recorded_at < prev) AS inversions,
  max(CASE WHEN recorded_at < prev THEN (epoch_us(prev) - epoch_us(recorded_at)) / 60000000.0 END) AS worst_gap_minutes
FROM p GROUP BY run_id HAVING count(*) FILTER (WHERE recorded_at < prev) > 0

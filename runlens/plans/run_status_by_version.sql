-- Run counts by status for every model version.
WITH c AS (
  SELECT mv.model_id, mv.version_no,
    count(DISTINCT CASE WHEN r.status = 'Pending' THEN r.run_id END) AS pending,
    count(DISTINCT CASE WHEN r.status = 'Running' THEN r.run_id END) AS running,
    count(DISTINCT CASE WHEN r.status = 'Completed' THEN r.run_id END) AS completed,
    count(DISTINCT CASE WHEN r.status = 'Failed' THEN r.run_id END) AS failed,
    count(DISTINCT CASE WHEN r.status = 'Cancelled' THEN r.run_id END) AS cancelled,
    count(DISTINCT CASE WHEN r.status NOT IN ('Pending', 'Running', 'Completed', 'Failed', 'Cancelled') THEN r.run_id END) AS other
  FROM model_version mv LEFT JOIN training_run r ON r.model_id = mv.model_id AND r.version_no = mv.version_no
  GROUP BY mv.model_id, mv.version_no
)
SELECT *, pending + running + completed + failed + cancelled + other AS total FROM c

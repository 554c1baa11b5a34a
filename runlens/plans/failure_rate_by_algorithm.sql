-- Share of finished runs that failed, per algorithm.
WITH r AS (SELECT DISTINCT * FROM training_run WHERE status IN ('Completed', 'Failed', 'Cancelled'))
SELECT mv.algorithm, count(DISTINCT r.run_id) AS finished_runs,
  count(DISTINCT CASE WHEN r.status = 'Failed' THEN r.run_id END) AS failed_runs,
  count(DISTINCT CASE WHEN r.status = 'Failed' THEN r.run_id END) / count(DISTINCT r.run_id) AS failure_rate
FROM r JOIN model_version mv ON mv.model_id = r.model_id AND mv.version_no = r.version_no
GROUP BY mv.algorithm

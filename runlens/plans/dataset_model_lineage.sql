-- Models trained from each dataset version, with run counts and first and last use.
WITH du AS (SELECT DISTINCT * FROM dataset_used), runs AS (SELECT DISTINCT * FROM training_run)
SELECT du.dataset_id, du.version_no, r.model_id, any_value(d.dataset_name) AS dataset_name,
  any_value(m.model_name) AS model_name, count(DISTINCT r.run_id) AS runs,
  count(DISTINCT CASE WHEN r.status = 'Completed' THEN r.run_id END) AS completed_runs,
  list_sort(list(DISTINCT du.split_type)) AS splits, min(r.start_time) AS first_used, max(r.start_time) AS last_used
FROM du
JOIN dataset_version dv ON dv.dataset_id = du.dataset_id AND dv.version_no = du.version_no
JOIN dataset d ON d.dataset_id = du.dataset_id
JOIN runs r ON r.run_id = du.run_id
JOIN model m ON m.model_id = r.model_id
GROUP BY du.dataset_id, du.version_no, r.model_id

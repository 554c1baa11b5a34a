-- Completed runs, dataset versions and artifacts behind each deployment.
WITH d AS (SELECT DISTINCT * FROM deployment),
r AS (SELECT DISTINCT run_id, model_id, version_no FROM training_run WHERE status = 'Completed'),
v AS (SELECT DISTINCT dv.dataset_id, dv.version_no, ds.status FROM dataset_version dv JOIN dataset ds USING (dataset_id)),
u AS (SELECT DISTINCT r.model_id, r.version_no, v.dataset_id || '|' || v.version_no AS name, v.status IS DISTINCT FROM 'Active' AS gone
      FROM r JOIN dataset_used du ON du.run_id = r.run_id JOIN v ON v.dataset_id = du.dataset_id AND v.version_no = du.version_no),
a AS (SELECT r.model_id, r.version_no, count(*) AS n, sum(file_size) AS bytes
      FROM (SELECT DISTINCT * FROM model_artifact) f JOIN r USING (run_id) GROUP BY ALL)
SELECT deployment_id,
  (SELECT count(*) FROM r WHERE r.model_id = d.model_id AND r.version_no = d.version_number) AS runs,
  coalesce((SELECT list(DISTINCT name ORDER BY name) FROM u WHERE u.model_id = d.model_id AND u.version_no = d.version_number), []) AS dataset_versions,
  coalesce((SELECT list(DISTINCT name ORDER BY name) FILTER (gone) FROM u WHERE u.model_id = d.model_id AND u.version_no = d.version_number), []) AS inactive_versions,
  coalesce(a.n, 0) AS artifacts, CAST(coalesce(a.bytes, 0) AS DECIMAL(38,0)) AS artifact_bytes
FROM d LEFT JOIN a ON a.model_id = d.model_id AND a.version_no = d.version_number

-- One nested document per model with its owners and versions.
WITH r AS (SELECT DISTINCT run_id, status, model_id, version_no FROM training_run),
done AS (SELECT * FROM r WHERE status = 'Completed'),
runs AS (SELECT model_id, version_no, count(*) AS runs FROM r GROUP BY ALL),
best AS (SELECT model_id, version_no, max(f1_score) AS best_f1 FROM done JOIN evaluation_metric USING (run_id) GROUP BY ALL),
data AS (SELECT model_id, version_no, list(DISTINCT dataset_id ORDER BY dataset_id) AS datasets FROM (SELECT run_id, model_id, version_no FROM done)
         JOIN (SELECT run_id, dataset_id FROM dataset_used) USING (run_id) GROUP BY ALL),
deployed AS (SELECT model_id, version_number AS version_no, list(DISTINCT deployment_id ORDER BY deployment_id) AS deployments FROM deployment GROUP BY ALL),
versions AS (
  SELECT v.model_id, list({'version_no': v.version_no, 'algorithm': v.algorithm, 'status': v.status, 'runs': coalesce(runs, 0), 'best_f1': best_f1,
                           'datasets': coalesce(datasets, []), 'deployments': coalesce(deployments, [])} ORDER BY v.version_no) AS versions
  FROM (SELECT DISTINCT model_id, version_no, algorithm, status FROM model_version) v LEFT JOIN runs USING (model_id, version_no)
  LEFT JOIN best USING (model_id, version_no) LEFT JOIN data USING (model_id, version_no) LEFT JOIN deployed USING (model_id, version_no)
  GROUP BY v.model_id),
owners AS (SELECT target_id AS model_id, list(DISTINCT user_id ORDER BY user_id) AS owners FROM user_link
           WHERE link_type = 'model' AND link_role = 'Owner' GROUP BY ALL)
SELECT model_id, model_name, coalesce(owners, []) AS owners, coalesce(versions, []) AS versions
FROM (SELECT DISTINCT model_id, model_name FROM model) LEFT JOIN owners USING (model_id) LEFT JOIN versions USING (model_id)

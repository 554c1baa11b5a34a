-- Row counts before and after deprecated datasets go with their versions, uses and links.
WITH gone AS (SELECT dataset_id FROM dataset WHERE status = 'Deprecated'),
c AS (
  SELECT 'dataset' AS table_name, count(*) AS n, count(*) FILTER (status = 'Deprecated') AS k FROM dataset
  UNION ALL SELECT 'dataset_version', count(*), count(*) FILTER (dataset_id IN (FROM gone)) FROM dataset_version
  UNION ALL SELECT 'dataset_used', count(*), count(*) FILTER (EXISTS (
    SELECT 1 FROM dataset_version v WHERE v.dataset_id IN (FROM gone) AND v.dataset_id = u.dataset_id AND v.version_no = u.version_no)) FROM dataset_used u
  UNION ALL SELECT 'user_link', count(*), count(*) FILTER (link_type = 'dataset' AND target_id IN (FROM gone)) FROM user_link)
SELECT table_name, n AS rows_before, k AS rows_deleted, n - k AS rows_after FROM c

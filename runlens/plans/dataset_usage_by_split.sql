-- Distinct runs per dataset and split type, unused datasets with zeros.
WITH du AS (SELECT DISTINCT * FROM dataset_used)
SELECT d.dataset_id, d.dataset_name,
  count(DISTINCT CASE WHEN split_type = 'Train' THEN run_id END) AS train,
  count(DISTINCT CASE WHEN split_type = 'Validation' THEN run_id END) AS validation,
  count(DISTINCT CASE WHEN split_type = 'Test' THEN run_id END) AS test,
  count(DISTINCT CASE WHEN split_type = 'Full' THEN run_id END) AS "full",
  count(DISTINCT CASE WHEN split_type NOT IN ('Train', 'Validation', 'Test', 'Full') THEN run_id END) AS other_split,
  count(DISTINCT run_id) AS runs
FROM dataset d LEFT JOIN du ON du.dataset_id = d.dataset_id
GROUP BY d.dataset_id, d.dataset_name

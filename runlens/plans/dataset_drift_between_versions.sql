-- Mean final metrics of the completed runs trained on each dataset version, and the change from
-- the dataset's previous trained-on version (created_at order, ties by version text).
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
runs AS (SELECT DISTINCT run_id, model_id FROM training_run WHERE status = 'Completed'),
used AS (SELECT DISTINCT run_id, dataset_id, version_no FROM dataset_used WHERE split_type = 'Train'),
fin AS (
  SELECT * FROM (SELECT em.*, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_id DESC) AS rn FROM em)
  WHERE rn = 1
),
pr AS (
  SELECT u.dataset_id, u.version_no, u.run_id, r.model_id, fin.f1_score, fin.validation_loss
  FROM used u JOIN runs r ON r.run_id = u.run_id JOIN fin ON fin.run_id = u.run_id
),
v AS (
  SELECT dataset_id, version_no, count(DISTINCT run_id) AS runs, count(DISTINCT model_id) AS models,
    CAST(CAST(CASE WHEN count(f1_score) = 0 THEN NULL WHEN sum(CAST(f1_score * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score))) ELSE (2 * sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS mean_f1,
    CAST(CAST(CASE WHEN count(validation_loss) = 0 THEN NULL WHEN sum(CAST(validation_loss * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss))) ELSE (2 * sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS mean_vloss
  FROM pr GROUP BY dataset_id, version_no
),
j AS (
  SELECT v.dataset_id, d.dataset_name, v.version_no, dv.created_at, dv.num_rows, v.runs, v.models, v.mean_f1, v.mean_vloss
  FROM v
  JOIN (SELECT DISTINCT dataset_id, version_no, num_rows, created_at FROM dataset_version) dv
    ON dv.dataset_id = v.dataset_id AND dv.version_no = v.version_no
  LEFT JOIN dataset d ON d.dataset_id = v.dataset_id
)
SELECT dataset_id, dataset_name, version_no, created_at, num_rows, runs, models, mean_f1, mean_vloss,
  lag(version_no) OVER w AS prev_version_no,
  num_rows - lag(num_rows) OVER w AS rows_added,
  CAST(mean_f1 - lag(mean_f1) OVER w AS DECIMAL(11,4)) AS f1_delta,
  CAST(mean_vloss - lag(mean_vloss) OVER w AS DECIMAL(11,4)) AS vloss_delta
FROM j
WINDOW w AS (PARTITION BY dataset_id ORDER BY created_at, version_no)

-- Versions of a model compared with the version its latest Production deployment serves, on the
-- rounded exact means of their completed runs' final F1 and loss; promote on +0.0100 F1 and no worse loss.
WITH em AS (SELECT DISTINCT * FROM evaluation_metric),
runs AS (SELECT DISTINCT run_id, model_id, version_no FROM training_run WHERE status = 'Completed'),
fin AS (
  SELECT * FROM (SELECT em.*, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_id DESC) AS rn FROM em)
  WHERE rn = 1
),
pv AS (
  SELECT r.model_id, r.version_no, count(DISTINCT r.run_id) AS runs,
    CAST(CAST(CASE WHEN count(f1_score) = 0 THEN NULL WHEN sum(CAST(f1_score * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score))) ELSE (2 * sum(CAST(f1_score * 10000 AS HUGEINT)) + count(f1_score)) // (2 * count(f1_score)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS mean_f1,
    CAST(CAST(CASE WHEN count(validation_loss) = 0 THEN NULL WHEN sum(CAST(validation_loss * 10000 AS HUGEINT)) < 0 THEN -((2 * -sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss))) ELSE (2 * sum(CAST(validation_loss * 10000 AS HUGEINT)) + count(validation_loss)) // (2 * count(validation_loss)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS mean_vloss
  FROM runs r JOIN fin ON fin.run_id = r.run_id
  WHERE EXISTS (SELECT 1 FROM model_version mv WHERE mv.model_id = r.model_id AND mv.version_no = r.version_no)
  GROUP BY r.model_id, r.version_no
),
live AS (
  SELECT * FROM (
    SELECT model_id, deployment_id, version_number,
      row_number() OVER (PARTITION BY model_id ORDER BY deployed_at DESC NULLS LAST, deployment_id) AS rn
    FROM deployment WHERE status = 'Production')
  WHERE rn = 1
),
prod AS (
  SELECT l.model_id, l.deployment_id, l.version_number AS production_version,
    p.mean_f1 AS production_f1, p.mean_vloss AS production_vloss
  FROM live l JOIN pv p ON p.model_id = l.model_id AND p.version_no = l.version_number
),
j AS (
  SELECT prod.*, c.version_no AS candidate_version, c.runs AS candidate_runs, c.mean_f1 AS candidate_f1,
    c.mean_vloss AS candidate_vloss,
    CAST(c.mean_f1 - prod.production_f1 AS DECIMAL(11,4)) AS f1_gain,
    CAST(c.mean_vloss - prod.production_vloss AS DECIMAL(11,4)) AS vloss_change
  FROM prod JOIN pv c ON c.model_id = prod.model_id AND c.version_no <> prod.production_version
)
SELECT j.model_id, m.model_name, deployment_id, production_version, candidate_version, candidate_runs,
  production_f1, candidate_f1, f1_gain, production_vloss, candidate_vloss, vloss_change,
  CASE WHEN f1_gain >= 0.0100 AND vloss_change <= 0 THEN 'promote' ELSE 'hold' END AS verdict
FROM j LEFT JOIN model m ON m.model_id = j.model_id

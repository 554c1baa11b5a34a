-- Per-user activity and the inflated (join-product) storage figure.
WITH runs AS (SELECT DISTINCT * FROM training_run),
links AS (SELECT DISTINCT * FROM user_link),
r AS (SELECT user_id, count(DISTINCT run_id) AS rt, count(*) AS rr FROM runs WHERE user_id IS NOT NULL GROUP BY user_id),
l AS (
  SELECT user_id,
    count(DISTINCT CASE WHEN link_type = 'model' AND link_role = 'Owner' THEN target_id END) AS mo,
    count(DISTINCT CASE WHEN link_type = 'dataset' THEN target_id END) AS dc,
    count(*) FILTER (WHERE link_type = 'model') AS m,
    count(*) FILTER (WHERE link_type = 'dataset') AS d,
    count(*) FILTER (WHERE link_type = 'deployment') AS p
  FROM links GROUP BY user_id
),
inv AS (
  SELECT user_id, count(DISTINCT target_id) AS di FROM links
  WHERE link_type = 'deployment' AND target_id IN (SELECT deployment_id FROM deployment) GROUP BY user_id
),
a AS (
  SELECT user_id, count(DISTINCT artifact_id) AS au, sum(CAST(file_size AS HUGEINT)) AS s
  FROM model_artifact WHERE user_id IS NOT NULL GROUP BY user_id
),
j AS (
  SELECT u.*, coalesce(r.rt, 0) AS runs_triggered, coalesce(l.mo, 0) AS models_owned,
    coalesce(l.dc, 0) AS datasets_contributed, coalesce(a.au, 0) AS artifacts_uploaded,
    coalesce(inv.di, 0) AS deployments_involved,
    CAST(coalesce(a.s, 0) * greatest(coalesce(r.rr, 0), 1) * greatest(coalesce(l.m, 0), 1) * greatest(coalesce(l.d, 0), 1) * greatest(coalesce(l.p, 0), 1) AS HUGEINT) AS q
  FROM users u
  LEFT JOIN r ON r.user_id = u.user_id
  LEFT JOIN l ON l.user_id = u.user_id
  LEFT JOIN inv ON inv.user_id = u.user_id
  LEFT JOIN a ON a.user_id = u.user_id
)
SELECT
  CASE WHEN first_name IS NULL OR last_name IS NULL THEN NULL
       ELSE first_name || ' ' || coalesce(middle_name || ' ', '') || last_name END AS full_name,
  role, email, runs_triggered, models_owned, datasets_contributed, artifacts_uploaded,
  CAST(CAST(CASE WHEN q < 0 THEN -((2000 * -q + 1073741824) // 2147483648)
                 ELSE (2000 * q + 1073741824) // 2147483648 END AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3))
    AS total_storage_gb,
  deployments_involved
FROM j

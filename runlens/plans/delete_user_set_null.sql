-- Offboarding of every 'Surfer' user, with what it removes or clears per table.
WITH du AS (SELECT DISTINCT user_id FROM users WHERE role = 'Surfer'),
counts AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_before,
    (SELECT count(*) FROM users WHERE user_id IN (SELECT user_id FROM du)) AS rows_deleted, 0 AS refs_cleared
  UNION ALL SELECT 'user_link', (SELECT count(*) FROM user_link),
    (SELECT count(*) FROM user_link WHERE user_id IN (SELECT user_id FROM du)), 0
  UNION ALL SELECT 'training_run', (SELECT count(*) FROM training_run), 0,
    (SELECT count(*) FROM training_run WHERE user_id IN (SELECT user_id FROM du))
  UNION ALL SELECT 'model_artifact', (SELECT count(*) FROM model_artifact), 0,
    (SELECT count(*) FROM model_artifact WHERE user_id IN (SELECT user_id FROM du))
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after, CAST(refs_cleared AS BIGINT) AS refs_cleared
FROM counts

-- Each deployment's chain of baselines walked to its end.
WITH RECURSIVE walk(start_id, cur, nxt, hops, path) AS (
  SELECT deployment_id, deployment_id, compared_with, 0, [deployment_id] FROM deployment
  UNION ALL
  SELECT w.start_id, w.nxt, d.compared_with, w.hops + 1, list_append(w.path, w.nxt)
  FROM walk w JOIN deployment d ON d.deployment_id = w.nxt
  WHERE NOT list_contains(w.path, w.nxt)
)
SELECT start_id AS deployment_id, cur AS root_id, CAST(hops AS INTEGER) AS hops,
  CASE WHEN nxt IS NULL THEN 'root'
       WHEN nxt NOT IN (SELECT deployment_id FROM deployment) THEN 'missing' ELSE 'cycle' END AS ended
FROM (SELECT *, row_number() OVER (PARTITION BY start_id ORDER BY hops DESC) AS rn FROM walk) WHERE rn = 1

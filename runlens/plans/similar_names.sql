-- Every two different names of users, and of models, that share at least 70% of their three-character pieces.
WITH named AS (
  SELECT 'user' AS kind, concat_ws(' ', first_name, last_name) AS name, user_id AS id FROM users
  UNION ALL SELECT 'model', model_name, model_id FROM model),
names AS (
  SELECT kind, trim(regexp_replace(lower(name), '[\s\pZ]+', ' ', 'g')) AS name, count(DISTINCT id) AS ids FROM named GROUP BY ALL),
pieces AS (
  SELECT *, list_distinct(list_transform(range(1, length(name) + 1), lambda i: substring(' ' || name || ' ', i, 3))) AS p FROM names WHERE name <> '')
SELECT a.kind, a.name AS name_a, b.name AS name_b, a.ids AS ids_a, b.ids AS ids_b,
  len(list_intersect(a.p, b.p)) / (len(a.p) + len(b.p) - len(list_intersect(a.p, b.p))) AS similarity
FROM pieces a JOIN pieces b ON a.kind = b.kind AND a.name < b.name
WHERE 10 * len(list_intersect(a.p, b.p)) >= 7 * (len(a.p) + len(b.p) - len(list_intersect(a.p, b.p)))

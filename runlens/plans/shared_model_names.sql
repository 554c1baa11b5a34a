-- Model names shared by several models once blanks and case are ignored.
WITH m AS (SELECT model_id, model_name, lower(regexp_replace(model_name, '^\s+|\s+$', '', 'g')) AS name_key FROM model),
e AS (SELECT name_key, max(n) >= 2 AS exact_clash FROM (
        SELECT name_key, model_name, count(DISTINCT model_id) AS n FROM m GROUP BY ALL) GROUP BY name_key)
SELECT g.name_key, g.models, g.spellings, e.exact_clash FROM (
  SELECT name_key, count(DISTINCT model_id) AS models, list_sort(list(DISTINCT model_name)) AS spellings
  FROM m GROUP BY name_key HAVING count(DISTINCT model_id) >= 2
) g JOIN e USING (name_key)

-- Owner, editor and viewer counts per model.
SELECT m.model_id,
  count(DISTINCT CASE WHEN l.link_role = 'Owner' THEN l.user_id END) AS owners,
  count(DISTINCT CASE WHEN l.link_role = 'Editor' THEN l.user_id END) AS editors,
  count(DISTINCT CASE WHEN l.link_role = 'Viewer' THEN l.user_id END) AS viewers,
  count(DISTINCT l.user_id) AS users_total,
  count(DISTINCT CASE WHEN l.link_role = 'Owner' THEN l.user_id END) = 0 AS no_owner
FROM model m LEFT JOIN user_link l ON l.link_type = 'model' AND l.target_id = m.model_id
GROUP BY m.model_id

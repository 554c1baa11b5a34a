-- Days with at least one live deployment, per version, environment and month, from the changes in their number.
WITH d AS (SELECT DISTINCT * FROM deployment),
live AS (SELECT model_id, version_number, environment, deployed_at AS a, coalesce(retired_at,
           lead(deployed_at) OVER (PARTITION BY model_id, environment ORDER BY deployed_at, deployment_id),
           (SELECT greatest(max(deployed_at), max(retired_at)) FROM deployment)) AS b
         FROM d WHERE status IS DISTINCT FROM 'Failed'),
months AS (SELECT m AS first, m + INTERVAL 1 MONTH AS last FROM (SELECT unnest(generate_series(
             (SELECT date_trunc('month', min(a)) FROM live), (SELECT max(b) FROM live), INTERVAL 1 MONTH)) AS m)),
parts AS (SELECT model_id, version_number, environment, first, greatest(a, first) AS a, least(b, last) AS b
          FROM live JOIN months ON a < last AND b > first WHERE b > a),
steps AS (SELECT * EXCLUDE (a, b), a AS moment, 1 AS step FROM parts UNION ALL SELECT * EXCLUDE (a, b), b, -1 FROM parts),
n AS (SELECT *, sum(step) OVER w AS up, lead(moment) OVER w AS until FROM steps
      WINDOW w AS (PARTITION BY model_id, version_number, environment, first ORDER BY moment, step DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_id, version_number, environment, strftime(first, '%Y-%m') AS year_month,
  sum(epoch_us(until) - epoch_us(moment)) FILTER (up > 0) / 86400000000 AS live_days
FROM n GROUP BY model_id, version_number, environment, first

-- Distinct snapshots and runs per recorded month.
SELECT strftime(recorded_at, '%Y-%m') AS year_month, count(*) AS rows, count(DISTINCT run_id) AS runs
FROM (SELECT DISTINCT * FROM evaluation_metric) GROUP BY 1

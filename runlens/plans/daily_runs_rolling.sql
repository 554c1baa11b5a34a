-- Runs per start day over the whole span, with a trailing seven-day total.
WITH r AS (SELECT run_id, min(CAST(start_time AS DATE)) AS day FROM training_run GROUP BY run_id),
c AS (SELECT day, count(*) AS runs FROM r GROUP BY day),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
j AS (SELECT days.day, coalesce(c.runs, 0) AS runs FROM days LEFT JOIN c USING (day))
SELECT day, runs, CAST(sum(runs) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS runs_7d FROM j

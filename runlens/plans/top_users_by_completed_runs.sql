-- Users with the most completed runs, ties at the cut kept.
WITH c AS (SELECT r.user_id, count(DISTINCT r.run_id) AS completed_runs FROM training_run r
           WHERE r.status = 'Completed' AND r.user_id IN (SELECT user_id FROM users) GROUP BY r.user_id),
k AS (SELECT c.*, CAST(rank() OVER (ORDER BY completed_runs DESC) AS INTEGER) AS rank FROM c)
SELECT k.user_id, u.email, k.completed_runs, k.rank FROM k JOIN users u ON u.user_id = k.user_id WHERE k.rank <= 10

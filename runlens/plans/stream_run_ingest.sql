-- One row per distinct run.
SELECT DISTINCT * FROM training_run

-- One row per distinct snapshot.
SELECT DISTINCT * FROM evaluation_metric

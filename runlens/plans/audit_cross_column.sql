-- Cross-column rule violations.
SELECT 'training_run' AS table_name, 'run_end_after_start' AS rule, run_id AS row_key FROM training_run WHERE end_time < start_time
UNION
SELECT 'deployment', 'retired_after_deployed', deployment_id FROM deployment WHERE retired_at < deployed_at
UNION
SELECT 'deployment', 'no_self_compare', deployment_id FROM deployment WHERE compared_with = deployment_id

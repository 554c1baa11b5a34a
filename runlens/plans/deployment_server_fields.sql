-- Fields of each deployment's JSON server description.
WITH d AS (SELECT deployment_id, server_info,
             coalesce(json_valid(server_info) AND json_type(server_info) = 'OBJECT', false) AS ok FROM deployment)
SELECT deployment_id, ok AS parse_ok,
  CASE WHEN ok AND json_type(server_info, '$.provider') = 'VARCHAR' THEN server_info ->> '$.provider' END AS provider,
  CASE WHEN ok AND json_type(server_info, '$.instance') = 'VARCHAR' THEN server_info ->> '$.instance' END AS instance,
  CASE WHEN ok AND json_type(server_info, '$.region') = 'VARCHAR' THEN server_info ->> '$.region' END AS region,
  CASE WHEN ok AND json_type(server_info, '$.replicas') IN ('BIGINT', 'UBIGINT') THEN CAST(server_info ->> '$.replicas' AS BIGINT) END AS replicas,
  CASE WHEN ok AND json_type(server_info, '$.autoscale') = 'BOOLEAN' THEN CAST(server_info ->> '$.autoscale' AS BOOLEAN) END AS autoscale
FROM d

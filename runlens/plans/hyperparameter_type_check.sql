-- Hyperparameter values that do not parse as their declared type.
WITH hp AS (SELECT DISTINCT * FROM hyperparameter)
SELECT run_id, parameter_name, data_type, value,
  CASE WHEN data_type NOT IN ('int', 'float', 'string', 'bool') THEN 'unknown_type' ELSE 'bad_value' END AS problem
FROM hp
WHERE data_type NOT IN ('int', 'float', 'string', 'bool')
   OR (data_type = 'int' AND NOT regexp_full_match(value, '-?[0-9]+'))
   OR (data_type = 'float' AND NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
   OR (data_type = 'bool' AND value NOT IN ('true', 'false'))

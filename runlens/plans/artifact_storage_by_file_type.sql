-- Artifact count and bytes per file type, each artifact once per type.
WITH a AS (SELECT DISTINCT artifact_id, file_size, unnest(file_types) AS file_type FROM model_artifact)
SELECT file_type, count(DISTINCT artifact_id) AS artifacts, CAST(sum(file_size) AS DECIMAL(38,0)) AS total_bytes,
  CAST(CAST(CASE WHEN sum(file_size) < 0 THEN -((2000 * -sum(CAST(file_size AS HUGEINT)) + 1073741824) // 2147483648)
       ELSE (2000 * sum(CAST(file_size AS HUGEINT)) + 1073741824) // 2147483648 END AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3)) AS total_gib
FROM a WHERE file_type IS NOT NULL GROUP BY file_type

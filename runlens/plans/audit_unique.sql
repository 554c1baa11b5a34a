-- Rows sharing a unique value under another key.
SELECT 'users' AS table_name, 'unique:email' AS rule, user_id AS row_key, email AS value FROM (SELECT DISTINCT user_id, email FROM users WHERE email IS NOT NULL)
WHERE email IN (SELECT email FROM (SELECT DISTINCT user_id, email FROM users WHERE email IS NOT NULL) GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'model_artifact', 'unique:file_path', artifact_id, file_path FROM (SELECT DISTINCT artifact_id, file_path FROM model_artifact WHERE file_path IS NOT NULL)
WHERE file_path IN (SELECT file_path FROM (SELECT DISTINCT artifact_id, file_path FROM model_artifact WHERE file_path IS NOT NULL) GROUP BY file_path HAVING count(*) > 1)

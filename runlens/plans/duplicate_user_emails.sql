-- Users whose emails match once surrounding blanks and case are ignored.
WITH u AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM users WHERE email IS NOT NULL)
SELECT email_key, count(DISTINCT user_id) AS users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM u GROUP BY email_key HAVING count(DISTINCT user_id) >= 2

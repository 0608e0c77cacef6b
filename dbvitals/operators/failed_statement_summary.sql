-- Failed executions per instance and error text with distinct fingerprints and first/last time.
WITH ex AS (SELECT DISTINCT ON (exec_id) * FROM query_log WHERE error IS NOT NULL),
fp AS (
  SELECT instance_id, error, executed_at,
         trim(regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(query, '''[^'']*(?:''''[^'']*)*''', '?', 'g'),
               '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
             '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
           '\s+', ' ', 'g')) AS fingerprint
  FROM ex
)
SELECT instance_id, error, count(*)::BIGINT AS failures, count(DISTINCT fingerprint)::BIGINT AS statements,
       min(executed_at) AS first_at, max(executed_at) AS last_at
FROM fp GROUP BY instance_id, error

-- Per instance, fingerprint and hour with at least 5 calls and a mean of at least 500 ms.
WITH ex AS (SELECT DISTINCT ON (exec_id) * FROM query_log WHERE error IS NULL AND exec_us >= 0),
fp AS (
  SELECT instance_id, exec_us, date_trunc('hour', executed_at) AS hour,
         trim(regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(query, '''[^'']*(?:''''[^'']*)*''', '?', 'g'),
               '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
             '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
           '\s+', ' ', 'g')) AS query
  FROM ex
), a AS (
  SELECT instance_id, query, hour, count(*)::BIGINT AS calls, sum(exec_us)::HUGEINT AS us
  FROM fp GROUP BY instance_id, query, hour
), g AS (
  SELECT *, CAST(((2 * us + 10 * calls) // (20 * calls))::DECIMAL(38,0) * 0.01 AS DECIMAL(20,2)) AS avg_ms
  FROM a WHERE calls >= 5 AND us >= 500000 * calls
)
SELECT instance_id, query, hour, calls, avg_ms, CASE WHEN avg_ms > 1000 THEN 'CRITICAL' ELSE 'WARN' END AS severity
FROM g

-- Successful executions without broken rows, rolled up per instance and statement fingerprint.
WITH ex AS (
  SELECT DISTINCT ON (exec_id) * FROM query_log
  WHERE error IS NULL AND exec_us >= 0 AND rows >= 0 AND exec_id IS NOT NULL AND instance_id IS NOT NULL
    AND executed_at IS NOT NULL AND query IS NOT NULL
), fp AS (
  SELECT instance_id, exec_us, rows, shared_blks_hit, shared_blks_read,
         trim(regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(query, '''[^'']*(?:''''[^'']*)*''', '?', 'g'),
               '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
             '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
           '\s+', ' ', 'g')) AS query
  FROM ex
)
SELECT instance_id, query, count(*)::BIGINT AS calls,
       CAST(sum(exec_us)::DECIMAL(38,0) * 0.001 AS DECIMAL(20,3)) AS total_exec_time,
       sum(coalesce(rows, 0))::BIGINT AS rows,
       sum(coalesce(shared_blks_hit, 0))::BIGINT AS shared_blks_hit,
       sum(coalesce(shared_blks_read, 0))::BIGINT AS shared_blks_read
FROM fp GROUP BY instance_id, query

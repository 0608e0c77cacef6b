-- The slow-statement rule (3 calls, 50 ms, top 15) over fingerprints rolled up from raw executions.
WITH ex AS (
  SELECT DISTINCT ON (exec_id) * FROM query_log
  WHERE error IS NULL AND exec_us >= 0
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
), st AS (
  SELECT instance_id, query, count(*)::BIGINT AS calls, sum(exec_us)::HUGEINT AS us,
         sum(coalesce(rows, 0))::HUGEINT AS rows,
         sum(coalesce(shared_blks_hit, 0))::HUGEINT AS hit,
         sum(coalesce(shared_blks_read, 0))::HUGEINT AS rd
  FROM fp GROUP BY instance_id, query
), t AS (
  SELECT * FROM st WHERE calls >= 3 AND us >= 50000 * calls::HUGEINT
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id
                               ORDER BY us::DOUBLE / calls DESC, query) AS rnk
  FROM t
)
SELECT instance_id, rnk::INTEGER AS rank, left(query, 120) AS query_preview, calls,
       CAST(((2 * us + 10 * calls) // (20 * calls))::DECIMAL(38,0) * 0.01 AS DECIMAL(20,2)) AS avg_ms,
       CAST(((2 * us + 10) // 20)::DECIMAL(38,0) * 0.01 AS DECIMAL(20,2)) AS total_ms,
       CAST(((20 * rows + calls) // (2 * calls))::DECIMAL(38,0) * 0.1 AS DECIMAL(20,1)) AS avg_rows,
       CASE WHEN hit + rd = 0 THEN NULL
            ELSE CAST(((20000 * hit + hit + rd) // (2 * (hit + rd)))::DECIMAL(38,0) * 0.01
                      AS DECIMAL(5,2)) END AS cache_hit_pct
FROM ranked WHERE rnk <= 15

-- Grades of the slow statements (defaults: 5 calls, 100 ms, top 15 per instance).
WITH s AS (
  SELECT * FROM statement_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), newest AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY instance_id
), snap AS (
  SELECT s.* FROM s JOIN newest USING (instance_id, snapshot_at)
  QUALIFY row_number() OVER (PARTITION BY s.instance_id, s.queryid ORDER BY s.stat_id) = 1
), t AS (
  SELECT instance_id, query, calls, shared_blks_hit, shared_blks_read,
         (total_exec_time * 1000)::HUGEINT AS us
  FROM snap
  WHERE calls > 0 AND calls >= 5 AND (total_exec_time * 1000)::HUGEINT >= 100000 * calls::HUGEINT
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id
                               ORDER BY us::DOUBLE / calls DESC, query) AS rnk
  FROM t
), slow AS (
  SELECT instance_id, rnk, calls,
         CAST(((2 * us + 10 * calls) // (20 * calls))::DECIMAL(38,0) * 0.01 AS DECIMAL(20,2)) AS avg_ms,
         CASE WHEN shared_blks_hit + shared_blks_read = 0 THEN NULL
              ELSE CAST(((20000 * shared_blks_hit::HUGEINT + shared_blks_hit + shared_blks_read)
                         // (2 * (shared_blks_hit::HUGEINT + shared_blks_read)))::DECIMAL(38,0) * 0.01
                        AS DECIMAL(5,2)) END AS cache_hit_pct
  FROM ranked WHERE rnk <= 15
)
SELECT instance_id, 'slow_query_' || rnk AS check_name,
       CASE WHEN avg_ms > 1000 THEN 'CRITICAL' WHEN avg_ms > 500 THEN 'WARN' ELSE 'OK' END AS severity,
       'Query averaging ' || avg_ms::VARCHAR || 'ms over ' || calls || ' calls' AS finding,
       CASE WHEN coalesce(cache_hit_pct, 0) < 95
            THEN 'Low cache hit: review shared_buffers and working set size.'
            ELSE 'Review predicates and add/selective indexes where needed.' END AS recommendation
FROM slow

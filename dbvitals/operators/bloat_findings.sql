-- Findings for top-ten dead-row tables above 20% bloat: CRITICAL above 50%, else WARN.
WITH s AS (
  SELECT DISTINCT * FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), newest AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY instance_id
), snap AS (
  SELECT s.* FROM s JOIN newest USING (instance_id, snapshot_at) WHERE n_live_tup > 100
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id
                               ORDER BY n_dead_tup DESC, schemaname, relname) AS rnk
  FROM snap
), bloat AS (
  SELECT instance_id, schemaname, relname, n_dead_tup AS dead_rows,
         CAST(((20000 * n_dead_tup::HUGEINT + n_live_tup) // (2 * n_live_tup::HUGEINT))::DECIMAL(38,0) * 0.01
              AS DECIMAL(20,2)) AS bloat_pct
  FROM ranked WHERE rnk <= 10
)
SELECT instance_id, schemaname, relname, 'table_bloat_' || relname AS check_name,
       CASE WHEN bloat_pct > 50 THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       relname || ' has ' || bloat_pct::VARCHAR || '% bloat (' || dead_rows || ' dead rows)' AS finding,
       'Run VACUUM ANALYZE ' || relname || '; consider VACUUM FULL during maintenance for severe bloat.' AS recommendation
FROM bloat WHERE bloat_pct > 20

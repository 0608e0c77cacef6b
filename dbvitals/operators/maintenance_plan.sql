-- Indexes to drop and tables to vacuum on each primary, in order.
WITH ni AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM index_stats
  WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00' GROUP BY instance_id
), nt AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM table_stats
  WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00' GROUP BY instance_id
), p AS (SELECT instance_id, cluster_name FROM db_instances WHERE NOT is_replica),
used AS (
  SELECT DISTINCT instance_id, cluster_name, is_replica, schemaname, indexrelname
  FROM index_stats JOIN db_instances USING (instance_id)
  WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00' AND idx_scan <> 0
), drops AS (
  SELECT DISTINCT i.instance_id, 1 AS kind, index_bytes AS bytes,
         'DROP INDEX "' || replace(i.schemaname, '"', '""') || '"."' || replace(i.indexrelname, '"', '""') || '";' AS command
  FROM index_stats i JOIN ni USING (instance_id, snapshot_at) JOIN p USING (instance_id)
  JOIN table_catalog c ON c.instance_id = i.instance_id AND c.schemaname = i.schemaname AND c.tablename = i.relname
  WHERE right(i.indexrelname, 4) <> 'pkey' AND right(i.indexrelname, 4) <> '_key'
    AND NOT EXISTS (SELECT 1 FROM used u WHERE u.schemaname = i.schemaname AND u.indexrelname = i.indexrelname
                    AND (u.instance_id = i.instance_id OR u.is_replica AND u.cluster_name = p.cluster_name))
), vacuums AS (
  SELECT DISTINCT t.instance_id, CASE WHEN 20000 * n_dead_tup >= 10001 * n_live_tup THEN 3 ELSE 2 END AS kind, total_bytes AS bytes,
         CASE WHEN 20000 * n_dead_tup >= 10001 * n_live_tup THEN 'VACUUM FULL ANALYZE "' ELSE 'VACUUM ANALYZE "' END
         || replace(t.schemaname, '"', '""') || '"."' || replace(t.relname, '"', '""') || '";' AS command
  FROM table_stats t JOIN nt USING (instance_id, snapshot_at) JOIN p USING (instance_id)
  JOIN table_catalog c ON c.instance_id = t.instance_id AND c.schemaname = t.schemaname AND c.tablename = t.relname
  WHERE n_live_tup > 100 AND 20000 * n_dead_tup >= 4001 * n_live_tup -- above 20.00% once rounded
)
SELECT instance_id, (row_number() OVER (PARTITION BY instance_id ORDER BY kind, bytes DESC, command))::INTEGER AS step,
       command, bytes, kind = 3 AS needs_window
FROM (SELECT * FROM drops UNION ALL SELECT instance_id, kind, bytes, command FROM vacuums)

-- Servers without telemetry of a kind in the three weeks before the cut-off.
WITH seen AS (
  SELECT instance_id, 'query_log' AS source, executed_at AS seen_at FROM query_log
  UNION ALL SELECT instance_id, 'statement_stats', snapshot_at FROM statement_stats
  UNION ALL SELECT instance_id, 'table_stats', snapshot_at FROM table_stats
  UNION ALL SELECT instance_id, 'index_stats', snapshot_at FROM index_stats
  UNION ALL SELECT instance_id, 'replication_stats', sampled_at FROM replication_stats
), servers AS (
  SELECT instance_id FROM seen UNION SELECT instance_id FROM db_instances
  UNION SELECT primary_instance_id FROM replication_stats WHERE primary_instance_id IS NOT NULL
), latest AS (
  SELECT s.instance_id, k.source, max(seen_at) FILTER (seen_at <= TIMESTAMP '2026-12-01 00:00:00') AS last_seen_at
  FROM servers s CROSS JOIN (SELECT DISTINCT source FROM seen) k LEFT JOIN seen USING (instance_id, source) GROUP BY ALL
)
SELECT instance_id, source, last_seen_at, instance_id IN (SELECT instance_id FROM db_instances) AS is_listed
FROM latest WHERE last_seen_at IS NULL OR last_seen_at < TIMESTAMP '2026-11-10 00:00:00'

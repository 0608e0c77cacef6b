-- Whether shared buffers hold the tables that take 99% of a server's block accesses.
WITH t AS (
  SELECT DISTINCT * FROM table_stats JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM table_stats
    WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00' GROUP BY instance_id) USING (instance_id, snapshot_at)
), i AS (
  SELECT DISTINCT * FROM index_stats JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM index_stats
    WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00' GROUP BY instance_id) USING (instance_id, snapshot_at)
), used AS (
  SELECT instance_id, schemaname, relname, total_bytes, coalesce(heap_blks_hit, 0) + coalesce(heap_blks_read, 0)
    + coalesce((SELECT sum(coalesce(idx_blks_hit, 0) + coalesce(idx_blks_read, 0)) FROM i
                WHERE i.instance_id = t.instance_id AND i.schemaname = t.schemaname AND i.relname = t.relname), 0) AS n
  FROM t
), summed AS (
  SELECT *, sum(n) OVER (PARTITION BY instance_id ORDER BY n DESC, schemaname, relname ROWS UNBOUNDED PRECEDING) - n AS before,
         sum(n) OVER (PARTITION BY instance_id) AS total FROM used
), working AS (
  SELECT instance_id, count(*) AS tables, sum(total_bytes)::BIGINT AS bytes FROM summed WHERE before * 100 < total * 99 GROUP BY instance_id
)
SELECT instance_id, coalesce(tables, 0) AS tables, coalesce(bytes, 0) AS working_set_bytes,
       shared_buffers_mb::BIGINT * 1048576 AS shared_buffers_bytes, coalesce(bytes, 0) <= shared_buffers_mb::BIGINT * 1048576 AS fits
FROM (SELECT DISTINCT ON (instance_id) * FROM db_instances) LEFT JOIN working USING (instance_id)

-- Scan counters of the index named shop_orders_pkey in each instance's newest snapshot.
WITH s AS (
  SELECT DISTINCT * FROM index_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), newest AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY instance_id
)
SELECT instance_id, schemaname, indexrelname, idx_scan, idx_tup_read, idx_tup_fetch
FROM s JOIN newest USING (instance_id, snapshot_at)
WHERE indexrelname = 'shop_orders_pkey'

-- Indexes named like 'idx_shop_orders%' in each instance's newest snapshot, with readable size.
WITH s AS (
  SELECT DISTINCT * FROM index_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), newest AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY instance_id
)
SELECT instance_id, schemaname, indexrelname, idx_scan,
  CASE WHEN index_bytes < 10240 THEN index_bytes::VARCHAR || ' bytes'
       WHEN (index_bytes >> 9) < 20479 THEN (((index_bytes >> 9) + 1) // 2)::VARCHAR || ' kB'
       WHEN (index_bytes >> 19) < 20479 THEN (((index_bytes >> 19) + 1) // 2)::VARCHAR || ' MB'
       WHEN (index_bytes >> 29) < 20479 THEN (((index_bytes >> 29) + 1) // 2)::VARCHAR || ' GB'
       WHEN (index_bytes >> 39) < 20479 THEN (((index_bytes >> 39) + 1) // 2)::VARCHAR || ' TB'
       ELSE (((index_bytes >> 49) + 1) // 2)::VARCHAR || ' PB' END AS index_size
FROM s JOIN newest USING (instance_id, snapshot_at)
WHERE indexrelname LIKE 'idx_shop_orders%'

-- Catalogued public tables whose newest snapshot shows seq_scan > 10 and idx_scan < seq_scan div 2.
WITH s AS (
  SELECT DISTINCT * FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), newest AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY instance_id
), snap AS (
  SELECT s.* FROM s JOIN newest USING (instance_id, snapshot_at)
)
SELECT instance_id, relname, total_bytes,
  CASE WHEN total_bytes < 10240 THEN total_bytes::VARCHAR || ' bytes'
       WHEN (total_bytes >> 9) < 20479 THEN (((total_bytes >> 9) + 1) // 2)::VARCHAR || ' kB'
       WHEN (total_bytes >> 19) < 20479 THEN (((total_bytes >> 19) + 1) // 2)::VARCHAR || ' MB'
       WHEN (total_bytes >> 29) < 20479 THEN (((total_bytes >> 29) + 1) // 2)::VARCHAR || ' GB'
       WHEN (total_bytes >> 39) < 20479 THEN (((total_bytes >> 39) + 1) // 2)::VARCHAR || ' TB'
       ELSE (((total_bytes >> 49) + 1) // 2)::VARCHAR || ' PB' END AS table_size,
  seq_scan, idx_scan
FROM snap
WHERE schemaname = 'public' AND seq_scan > 10 AND idx_scan < seq_scan // 2
  AND EXISTS (SELECT 1 FROM table_catalog c
              WHERE c.instance_id = snap.instance_id AND c.schemaname = snap.schemaname
                AND c.tablename = snap.relname)
ORDER BY instance_id, seq_scan DESC, relname

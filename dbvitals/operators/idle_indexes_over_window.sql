-- Indexes whose scan counter never moved between consecutive snapshots from 2026-09-01 to 2026-12-01.
WITH s AS (
  SELECT DISTINCT * FROM index_stats
  WHERE snapshot_at BETWEEN TIMESTAMP '2026-09-01 00:00:00' AND TIMESTAMP '2026-12-01 00:00:00'
), p AS (
  SELECT *, lag(idx_scan) OVER (PARTITION BY instance_id, schemaname, indexrelname
                                ORDER BY snapshot_at) AS prev
  FROM s
), f AS (
  SELECT *, CASE WHEN prev IS NULL THEN 0
                 WHEN idx_scan > prev OR (idx_scan < prev AND idx_scan <> 0) THEN 1 ELSE 0 END AS moved
  FROM p
)
SELECT instance_id, schemaname, indexrelname,
       arg_max(relname, snapshot_at) AS relname, count(*)::BIGINT AS snapshots,
       arg_max(index_bytes, snapshot_at) AS index_bytes
FROM f GROUP BY instance_id, schemaname, indexrelname
HAVING count(*) >= 2 AND max(moved) = 0

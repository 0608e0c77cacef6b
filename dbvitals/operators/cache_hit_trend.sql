-- Per instance and snapshot, cache hit percentage of the block I/O since the previous snapshot.
WITH t AS (
  SELECT DISTINCT instance_id, schemaname, relname, snapshot_at, heap_blks_hit AS h, heap_blks_read AS r
  FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), tp AS (
  SELECT *, lag(h) OVER w AS ph, lag(r) OVER w AS pr FROM t
  WINDOW w AS (PARTITION BY instance_id, schemaname, relname ORDER BY snapshot_at)
), td AS (
  SELECT instance_id, snapshot_at,
         sum(CASE WHEN h < ph OR r < pr THEN h ELSE h - ph END)::HUGEINT AS dh,
         sum(CASE WHEN h < ph OR r < pr THEN r ELSE r - pr END)::HUGEINT AS dr
  FROM tp WHERE ph IS NOT NULL OR pr IS NOT NULL GROUP BY 1, 2
), i AS (
  SELECT DISTINCT instance_id, schemaname, indexrelname, snapshot_at, idx_blks_hit AS h, idx_blks_read AS r
  FROM index_stats
  WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00' AND idx_blks_hit IS NOT NULL AND idx_blks_read IS NOT NULL
), ip AS (
  SELECT *, lag(h) OVER w AS ph, lag(r) OVER w AS pr FROM i
  WINDOW w AS (PARTITION BY instance_id, schemaname, indexrelname ORDER BY snapshot_at)
), id AS (
  SELECT instance_id, snapshot_at,
         sum(CASE WHEN h < ph OR r < pr THEN h ELSE h - ph END)::HUGEINT AS dh,
         sum(CASE WHEN h < ph OR r < pr THEN r ELSE r - pr END)::HUGEINT AS dr
  FROM ip WHERE ph IS NOT NULL OR pr IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(td.instance_id, id.instance_id) AS instance_id,
       coalesce(td.snapshot_at, id.snapshot_at) AS snapshot_at,
       CASE WHEN td.dh + td.dr > 0 THEN CAST(((20000 * td.dh + td.dh + td.dr) // (2 * (td.dh + td.dr)))::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) END AS table_hit_pct,
       CASE WHEN id.dh + id.dr > 0 THEN CAST(((20000 * id.dh + id.dh + id.dr) // (2 * (id.dh + id.dr)))::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) END AS index_hit_pct
FROM td FULL JOIN id ON td.instance_id = id.instance_id AND td.snapshot_at = id.snapshot_at

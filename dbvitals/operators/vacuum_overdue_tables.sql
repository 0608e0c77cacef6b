-- Tables over 20% bloat in the newest snapshot whose latest vacuum is a week old or missing.
WITH s AS (
  SELECT DISTINCT * FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), snap AS (
  SELECT s.* FROM s JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY 1) m
  USING (instance_id, snapshot_at)
  WHERE n_live_tup > 100
), b AS (
  SELECT instance_id, schemaname, relname,
         CAST(((20000 * n_dead_tup::HUGEINT + n_live_tup) // (2 * nullif(n_live_tup, 0)::HUGEINT))::DECIMAL(38,0) * 0.01
              AS DECIMAL(20,2)) AS bloat_pct,
         greatest(last_vacuum, last_autovacuum) AS last_vacuum_at
  FROM snap
), a AS (
  SELECT *, floor((epoch(TIMESTAMP '2026-12-01 00:00:00') - epoch(last_vacuum_at)) / 86400)::INTEGER
         AS days_since_vacuum
  FROM b
)
SELECT instance_id, schemaname, relname, bloat_pct, last_vacuum_at, days_since_vacuum
FROM a WHERE bloat_pct > 20 AND (last_vacuum_at IS NULL OR days_since_vacuum >= 7)

-- One cache finding per instance: OK at 99% overall, WARN at 95%, else CRITICAL.
WITH ts AS (
  SELECT DISTINCT * FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), tn AS (
  SELECT ts.* FROM ts JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM ts GROUP BY 1) m
  USING (instance_id, snapshot_at)
), ix AS (
  SELECT DISTINCT * FROM index_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), ixn AS (
  SELECT ix.* FROM ix JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM ix GROUP BY 1) m
  USING (instance_id, snapshot_at)
), t AS (
  SELECT instance_id, coalesce(sum(heap_blks_hit), 0)::HUGEINT AS h, coalesce(sum(heap_blks_read), 0)::HUGEINT AS r
  FROM tn GROUP BY instance_id
), i AS (
  SELECT instance_id, coalesce(sum(idx_blks_hit), 0)::HUGEINT AS h, coalesce(sum(idx_blks_read), 0)::HUGEINT AS r
  FROM ixn GROUP BY instance_id
), pct AS (
  SELECT d.instance_id,
         CASE WHEN t.h + t.r > 0 THEN (20000 * t.h + t.h + t.r) // (2 * (t.h + t.r)) END AS th,
         CASE WHEN i.h + i.r > 0 THEN (20000 * i.h + i.h + i.r) // (2 * (i.h + i.r)) END AS ih
  FROM (SELECT DISTINCT instance_id FROM db_instances) d
  LEFT JOIN t USING (instance_id) LEFT JOIN i USING (instance_id)
), g AS (
  SELECT instance_id,
         CASE WHEN th IS NULL THEN '0' ELSE CAST(th::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2))::VARCHAR END AS t_text,
         CASE WHEN ih IS NULL THEN '0' ELSE CAST(ih::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2))::VARCHAR END AS i_text,
         CAST(((coalesce(th, 0) + coalesce(ih, 0) + 1) // 2)::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) AS overall
  FROM pct
), s AS (
  SELECT *, CASE WHEN overall >= 99 THEN 'OK' WHEN overall >= 95 THEN 'WARN' ELSE 'CRITICAL' END AS severity
  FROM g
)
SELECT instance_id, 'cache_hit_ratio' AS check_name, severity,
       'Table hit: ' || t_text || '% | Index hit: ' || i_text || '% | Overall: ' || overall::VARCHAR || '%' AS finding,
       CASE severity WHEN 'OK' THEN 'Cache performance is healthy.'
                     WHEN 'WARN' THEN 'Consider increasing shared_buffers and monitor I/O.'
                     ELSE 'Increase shared_buffers promptly; excessive disk reads observed.' END AS recommendation
FROM s

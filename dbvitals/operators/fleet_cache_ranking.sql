-- All instances ranked from worst to best overall cache hit percentage.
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
         coalesce(CASE WHEN t.h + t.r > 0 THEN (20000 * t.h + t.h + t.r) // (2 * (t.h + t.r)) END, 0) AS th,
         coalesce(CASE WHEN i.h + i.r > 0 THEN (20000 * i.h + i.h + i.r) // (2 * (i.h + i.r)) END, 0) AS ih
  FROM (SELECT DISTINCT instance_id FROM db_instances) d
  LEFT JOIN t USING (instance_id) LEFT JOIN i USING (instance_id)
), o AS (
  SELECT instance_id, CAST(((th + ih + 1) // 2)::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) AS overall_pct FROM pct
)
SELECT row_number() OVER (ORDER BY o.overall_pct, o.instance_id)::INTEGER AS rank, o.instance_id,
       d.cluster_name, d.engine_version, o.overall_pct
FROM o JOIN db_instances d USING (instance_id)

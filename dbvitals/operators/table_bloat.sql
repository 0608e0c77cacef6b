-- Per instance, the ten tables with most dead rows among those with over 100 live rows.
WITH s AS (
  SELECT DISTINCT * FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), newest AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY instance_id
), snap AS (
  SELECT s.* FROM s JOIN newest USING (instance_id, snapshot_at) WHERE n_live_tup > 100
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id
                               ORDER BY n_dead_tup DESC, schemaname, relname) AS rnk
  FROM snap
)
SELECT instance_id, rnk::INTEGER AS rank, schemaname, relname, n_live_tup AS live_rows,
       n_dead_tup AS dead_rows,
       CAST(((20000 * n_dead_tup::HUGEINT + n_live_tup) // (2 * n_live_tup::HUGEINT))::DECIMAL(38,0) * 0.01
            AS DECIMAL(20,2)) AS bloat_pct,
       coalesce(last_vacuum::VARCHAR || '+00', last_autovacuum::VARCHAR || '+00', 'Never') AS last_vacuum,
       CASE WHEN total_bytes < 10240 THEN total_bytes::VARCHAR || ' bytes'
            WHEN (total_bytes >> 9) < 20479 THEN (((total_bytes >> 9) + 1) // 2)::VARCHAR || ' kB'
            WHEN (total_bytes >> 19) < 20479 THEN (((total_bytes >> 19) + 1) // 2)::VARCHAR || ' MB'
            WHEN (total_bytes >> 29) < 20479 THEN (((total_bytes >> 29) + 1) // 2)::VARCHAR || ' GB'
            WHEN (total_bytes >> 39) < 20479 THEN (((total_bytes >> 39) + 1) // 2)::VARCHAR || ' TB'
            ELSE (((total_bytes >> 49) + 1) // 2)::VARCHAR || ' PB' END AS total_size
FROM ranked WHERE rnk <= 10

-- Change in size, live and dead rows between each table's first and last snapshot in the window.
WITH s AS (
  SELECT DISTINCT * FROM table_stats
  WHERE snapshot_at BETWEEN TIMESTAMP '2026-09-01 00:00:00' AND TIMESTAMP '2026-12-01 00:00:00'
)
SELECT instance_id, schemaname, relname, min(snapshot_at) AS first_at, max(snapshot_at) AS last_at,
       arg_max(total_bytes, snapshot_at) - arg_min(total_bytes, snapshot_at) AS bytes_change,
       arg_max(n_live_tup, snapshot_at) - arg_min(n_live_tup, snapshot_at) AS live_change,
       arg_max(n_dead_tup, snapshot_at) - arg_min(n_dead_tup, snapshot_at) AS dead_change
FROM s GROUP BY instance_id, schemaname, relname
HAVING count(DISTINCT snapshot_at) >= 2

-- Newest counters per instance, schema and table over every snapshot.
SELECT instance_id, schemaname, relname, snapshot_at, seq_scan, idx_scan, n_live_tup, n_dead_tup, total_bytes
FROM table_stats
QUALIFY row_number() OVER (PARTITION BY instance_id, schemaname, relname ORDER BY snapshot_at DESC) = 1

-- Newest counters per instance, schema and table among snapshots up to 2026-12-01.
SELECT instance_id, schemaname, relname, snapshot_at, relid, seq_scan, idx_scan, n_live_tup, n_dead_tup,
       last_vacuum, last_autovacuum, total_bytes, heap_blks_hit, heap_blks_read
FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY instance_id, schemaname, relname ORDER BY snapshot_at DESC) = 1

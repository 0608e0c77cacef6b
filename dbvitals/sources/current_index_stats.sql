-- Newest counters per instance, schema and index among snapshots up to 2026-12-01.
SELECT instance_id, schemaname, indexrelname, relname, snapshot_at, idx_scan, idx_tup_read, idx_tup_fetch,
       index_bytes, idx_blks_hit, idx_blks_read
FROM index_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY instance_id, schemaname, indexrelname ORDER BY snapshot_at DESC) = 1

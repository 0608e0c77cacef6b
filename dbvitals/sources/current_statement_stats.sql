-- Newest counters per instance and queryid among snapshots up to 2026-12-01.
SELECT instance_id, queryid, snapshot_at, query, calls, total_exec_time, rows, shared_blks_hit, shared_blks_read
FROM statement_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY instance_id, queryid ORDER BY snapshot_at DESC, stat_id) = 1

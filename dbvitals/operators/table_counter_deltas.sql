-- Scans and block reads between consecutive snapshots of each table, resets handled.
WITH s AS (SELECT DISTINCT * FROM table_stats),
p AS (
  SELECT *, lag(snapshot_at) OVER w AS prev_at, lag(seq_scan) OVER w AS p_seq,
         lag(idx_scan) OVER w AS p_idx, lag(heap_blks_hit) OVER w AS p_hit,
         lag(heap_blks_read) OVER w AS p_read
  FROM s WINDOW w AS (PARTITION BY instance_id, schemaname, relname ORDER BY snapshot_at)
), r AS (
  SELECT *, (seq_scan < p_seq OR heap_blks_hit < p_hit) AS reset FROM p WHERE prev_at IS NOT NULL
)
SELECT instance_id, schemaname, relname, snapshot_at,
  CASE WHEN reset THEN seq_scan ELSE seq_scan - p_seq END AS seq_scan,
  CASE WHEN reset THEN idx_scan ELSE idx_scan - p_idx END AS idx_scan,
  CASE WHEN reset THEN heap_blks_hit ELSE heap_blks_hit - p_hit END AS heap_blks_hit,
  CASE WHEN reset THEN heap_blks_read ELSE heap_blks_read - p_read END AS heap_blks_read,
  reset
FROM r

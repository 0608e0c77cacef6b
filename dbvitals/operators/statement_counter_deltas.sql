-- Work between consecutive snapshots of each statement, with counter resets handled.
WITH s AS (
  SELECT * FROM statement_stats
  QUALIFY row_number() OVER (PARTITION BY instance_id, queryid, snapshot_at ORDER BY stat_id) = 1
), p AS (
  SELECT *,
    lag(snapshot_at) OVER w AS prev_snapshot_at,
    lag(calls) OVER w AS p_calls, lag(total_exec_time) OVER w AS p_time,
    lag(rows) OVER w AS p_rows, lag(shared_blks_hit) OVER w AS p_hit,
    lag(shared_blks_read) OVER w AS p_read
  FROM s WINDOW w AS (PARTITION BY instance_id, queryid ORDER BY snapshot_at)
), r AS (
  SELECT *, (calls < p_calls OR total_exec_time < p_time) AS reset FROM p
  WHERE prev_snapshot_at IS NOT NULL
)
SELECT instance_id, queryid, snapshot_at, prev_snapshot_at,
  CASE WHEN reset THEN calls ELSE calls - p_calls END AS calls,
  CAST(CASE WHEN reset THEN total_exec_time ELSE total_exec_time - p_time END AS DECIMAL(20,3)) AS total_exec_time,
  CASE WHEN reset THEN rows ELSE rows - p_rows END AS rows,
  CASE WHEN reset THEN shared_blks_hit ELSE shared_blks_hit - p_hit END AS shared_blks_hit,
  CASE WHEN reset THEN shared_blks_read ELSE shared_blks_read - p_read END AS shared_blks_read,
  reset
FROM r

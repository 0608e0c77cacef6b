-- Index bytes beyond the growth of the table's live rows, from first to last common snapshot.
WITH t AS (
  SELECT DISTINCT instance_id, schemaname, relname, snapshot_at, n_live_tup FROM table_stats
  WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00' AND n_live_tup >= 1
), i AS (
  SELECT DISTINCT instance_id, schemaname, relname, snapshot_at, indexrelname, index_bytes FROM index_stats
), e AS (
  SELECT instance_id, schemaname, indexrelname, arg_max(relname, snapshot_at) AS relname,
         arg_min(index_bytes, snapshot_at) AS first_bytes, arg_min(n_live_tup, snapshot_at) AS first_live_rows,
         arg_max(index_bytes, snapshot_at) AS index_bytes, arg_max(n_live_tup, snapshot_at) AS live_rows
  FROM i JOIN t USING (instance_id, schemaname, relname, snapshot_at)
  GROUP BY instance_id, schemaname, indexrelname HAVING count(*) >= 2
)
SELECT *, greatest(0, (index_bytes::HUGEINT * first_live_rows - first_bytes::HUGEINT * live_rows) // first_live_rows)::BIGINT AS wasted_bytes
FROM e

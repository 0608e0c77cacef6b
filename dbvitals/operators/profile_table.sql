-- Rows, NULLs, exact distinct values, minimum and maximum of every query_log column.
SELECT * FROM (
  SELECT 'exec_id' AS column_name, count(*) AS row_count, count(*) - count(exec_id) AS null_count,
         count(DISTINCT exec_id) AS distinct_count, min(exec_id)::VARCHAR AS min_value, max(exec_id)::VARCHAR AS max_value FROM query_log
  UNION ALL SELECT 'instance_id', count(*), count(*) - count(instance_id), count(DISTINCT instance_id), min(instance_id)::VARCHAR, max(instance_id)::VARCHAR FROM query_log
  UNION ALL SELECT 'executed_at', count(*), count(*) - count(executed_at), count(DISTINCT executed_at), min(executed_at)::VARCHAR, max(executed_at)::VARCHAR FROM query_log
  UNION ALL SELECT 'logged_at', count(*), count(*) - count(logged_at), count(DISTINCT logged_at), min(logged_at)::VARCHAR, max(logged_at)::VARCHAR FROM query_log
  UNION ALL SELECT 'db_user', count(*), count(*) - count(db_user), count(DISTINCT db_user), min(db_user), max(db_user) FROM query_log
  UNION ALL SELECT 'query', count(*), count(*) - count(query), count(DISTINCT query), min(query), max(query) FROM query_log
  UNION ALL SELECT 'exec_us', count(*), count(*) - count(exec_us), count(DISTINCT exec_us), min(exec_us)::VARCHAR, max(exec_us)::VARCHAR FROM query_log
  UNION ALL SELECT 'rows', count(*), count(*) - count(rows), count(DISTINCT rows), min(rows)::VARCHAR, max(rows)::VARCHAR FROM query_log
  UNION ALL SELECT 'shared_blks_hit', count(*), count(*) - count(shared_blks_hit), count(DISTINCT shared_blks_hit), min(shared_blks_hit)::VARCHAR, max(shared_blks_hit)::VARCHAR FROM query_log
  UNION ALL SELECT 'shared_blks_read', count(*), count(*) - count(shared_blks_read), count(DISTINCT shared_blks_read), min(shared_blks_read)::VARCHAR, max(shared_blks_read)::VARCHAR FROM query_log
  UNION ALL SELECT 'error', count(*), count(*) - count(error), count(DISTINCT error), min(error), max(error) FROM query_log
)

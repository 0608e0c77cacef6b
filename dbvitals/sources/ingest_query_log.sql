-- One row per exec_id among the executions that are not broken.
SELECT DISTINCT ON (exec_id) * FROM query_log
WHERE exec_id IS NOT NULL AND instance_id IS NOT NULL AND executed_at IS NOT NULL
  AND query IS NOT NULL AND exec_us IS NOT NULL AND rows IS NOT NULL
  AND exec_us >= 0 AND rows >= 0

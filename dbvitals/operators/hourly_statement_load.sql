-- Executions, failures, total and longest time per instance and hour.
WITH ex AS (SELECT DISTINCT ON (exec_id) * FROM query_log WHERE exec_us >= 0)
SELECT instance_id, date_trunc('hour', executed_at) AS hour, count(*)::BIGINT AS executions,
       count(error)::BIGINT AS failures,
       CAST(sum(exec_us)::DECIMAL(38,0) * 0.001 AS DECIMAL(20,3)) AS total_exec_ms,
       max(exec_us) AS max_exec_us
FROM ex GROUP BY instance_id, date_trunc('hour', executed_at)

-- Ten-minute execution statistics per instance over the whole stream, each exec_id once.
WITH ex AS (SELECT DISTINCT ON (exec_id) * FROM query_log WHERE exec_us >= 0)
SELECT instance_id, time_bucket(INTERVAL 10 MINUTE, executed_at) AS window_start,
       count(*)::BIGINT AS executions, count(error)::BIGINT AS failures,
       CAST(sum(exec_us)::DECIMAL(38,0) * 0.001 AS DECIMAL(20,3)) AS total_exec_ms,
       max(exec_us) AS max_exec_us
FROM ex GROUP BY instance_id, time_bucket(INTERVAL 10 MINUTE, executed_at)

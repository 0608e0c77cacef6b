-- Each user's executions and share of its instance's execution time.
WITH ex AS (SELECT DISTINCT ON (exec_id) * FROM query_log WHERE exec_us >= 0),
u AS (SELECT instance_id, db_user, count(*)::BIGINT AS executions, sum(exec_us)::BIGINT AS total_exec_us
      FROM ex GROUP BY instance_id, db_user)
SELECT instance_id, db_user, executions, total_exec_us,
       CASE WHEN sum(total_exec_us) OVER (PARTITION BY instance_id) = 0 THEN 0.0
            ELSE total_exec_us / sum(total_exec_us) OVER (PARTITION BY instance_id) END AS time_share
FROM u

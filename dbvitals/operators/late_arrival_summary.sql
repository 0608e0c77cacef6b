-- Executions per instance and day, how many were logged over an hour late, and the worst delay.
WITH ex AS (SELECT DISTINCT ON (exec_id) * FROM query_log),
d AS (SELECT instance_id, CAST(executed_at AS DATE) AS day,
             epoch_us(logged_at) - epoch_us(executed_at) AS delay FROM ex)
SELECT instance_id, day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE delay > 3600000000)::BIGINT AS late_rows,
       floor(max(delay) / 1000000.0)::BIGINT AS max_delay_s
FROM d GROUP BY instance_id, day

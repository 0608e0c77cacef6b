-- Replicas more than 300 seconds behind the primary that their newest sample names.
WITH s AS (
  SELECT instance_id, max(last_commit_at) AS clock, arg_max_null(primary_instance_id, sampled_at) AS primary_instance_id
  FROM replication_stats WHERE sampled_at <= TIMESTAMP '2026-12-01 00:00:00' GROUP BY instance_id
), l AS (
  SELECT r.instance_id, r.primary_instance_id, cluster_name,
         (epoch_us(p.clock) - epoch_us(r.clock)) // 1000000 AS lag_s
  FROM s r JOIN s p ON p.instance_id = r.primary_instance_id
  LEFT JOIN db_instances d ON d.instance_id = r.primary_instance_id
)
SELECT instance_id, primary_instance_id, cluster_name, lag_s, 'replica_lag' AS check_name,
       CASE WHEN lag_s > 3600 THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       'Replica ' || instance_id || ' is ' || lag_s || ' seconds behind its primary ' || primary_instance_id AS finding,
       'Check the replica''s replay, its network and long queries that hold replay back.' AS recommendation
FROM l WHERE lag_s > 300

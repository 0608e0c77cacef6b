-- Per instance, current findings of the whole suite by severity and the worst severity.
WITH rd AS (
  SELECT * FROM (
    -- The suite's findings; only instance and severity matter here.
    WITH s AS (
      SELECT * FROM statement_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
    ), sn AS (
      SELECT s.* FROM s JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY 1) m
      USING (instance_id, snapshot_at)
      QUALIFY row_number() OVER (PARTITION BY s.instance_id, s.queryid ORDER BY s.stat_id) = 1
    ), slow AS (
      SELECT instance_id,
             CAST((((total_exec_time * 1000)::HUGEINT * 2 + 10 * calls) // (20 * calls))::DECIMAL(38,0) * 0.01
                  AS DECIMAL(20,2)) AS avg_ms,
             row_number() OVER (PARTITION BY instance_id
                                ORDER BY (total_exec_time * 1000)::HUGEINT::DOUBLE / calls DESC, query) AS rnk
      FROM sn WHERE calls > 0 AND calls >= 3 AND (total_exec_time * 1000)::HUGEINT >= 50000 * calls::HUGEINT
    ), ix AS (
      SELECT DISTINCT * FROM index_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
    ), ixn AS (
      SELECT ix.* FROM ix JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM ix GROUP BY 1) m
      USING (instance_id, snapshot_at)
    ), ts AS (
      SELECT DISTINCT * FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
    ), tn AS (
      SELECT ts.* FROM ts JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM ts GROUP BY 1) m
      USING (instance_id, snapshot_at)
    ), t AS (
      SELECT instance_id, coalesce(sum(heap_blks_hit), 0)::HUGEINT AS h, coalesce(sum(heap_blks_read), 0)::HUGEINT AS r FROM tn GROUP BY 1
    ), i AS (
      SELECT instance_id, coalesce(sum(idx_blks_hit), 0)::HUGEINT AS h, coalesce(sum(idx_blks_read), 0)::HUGEINT AS r FROM ixn GROUP BY 1
    ), pct AS (
      SELECT d.instance_id,
             coalesce(CASE WHEN t.h + t.r > 0 THEN (20000 * t.h + t.h + t.r) // (2 * (t.h + t.r)) END, 0) AS th,
             coalesce(CASE WHEN i.h + i.r > 0 THEN (20000 * i.h + i.h + i.r) // (2 * (i.h + i.r)) END, 0) AS ih
      FROM (SELECT DISTINCT instance_id FROM db_instances) d
      LEFT JOIN t USING (instance_id) LEFT JOIN i USING (instance_id)
    ), bl AS (
      SELECT instance_id,
             ((20000 * n_dead_tup::HUGEINT + n_live_tup) // (2 * n_live_tup::HUGEINT)) AS bh,
             row_number() OVER (PARTITION BY instance_id ORDER BY n_dead_tup DESC, schemaname, relname) AS rnk
      FROM tn WHERE n_live_tup > 100
    ), l AS (SELECT DISTINCT ON (capture_id, line_no) * FROM plan_lines),
    seqcap AS (SELECT capture_id FROM l GROUP BY capture_id HAVING bool_or(line ILIKE '%Seq Scan%'))
    SELECT instance_id, CASE WHEN avg_ms > 1000 THEN 'CRITICAL' WHEN avg_ms > 500 THEN 'WARN' ELSE 'OK' END AS severity
    FROM slow WHERE rnk <= 15
    UNION ALL
    SELECT instance_id, 'WARN' FROM ixn WHERE idx_scan = 0 AND indexrelname NOT LIKE '%_pkey'
    UNION ALL
    SELECT instance_id, CASE WHEN seq_scan > 1000 THEN 'CRITICAL' ELSE 'WARN' END FROM tn
    WHERE schemaname = 'public' AND seq_scan > 10 AND idx_scan < seq_scan // 2
      AND EXISTS (SELECT 1 FROM table_catalog c WHERE c.instance_id = tn.instance_id
                  AND c.schemaname = tn.schemaname AND c.tablename = tn.relname)
    UNION ALL
    SELECT instance_id, CASE WHEN (th + ih + 1) // 2 >= 9900 THEN 'OK'
                             WHEN (th + ih + 1) // 2 >= 9500 THEN 'WARN' ELSE 'CRITICAL' END FROM pct
    UNION ALL
    SELECT instance_id, CASE WHEN bh > 5000 THEN 'CRITICAL' ELSE 'WARN' END FROM bl WHERE rnk <= 10 AND bh > 2000
    UNION ALL
    SELECT c.instance_id, 'WARN' FROM plan_captures c JOIN seqcap USING (capture_id) WHERE c.error IS NULL
    UNION ALL
    SELECT instance_id, 'CRITICAL' FROM plan_captures WHERE error IS NOT NULL
  )
), counts AS (
  SELECT instance_id, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
         count(*) FILTER (WHERE severity = 'WARN') AS warn, count(*) FILTER (WHERE severity = 'OK') AS ok
  FROM rd GROUP BY instance_id
)
SELECT d.instance_id, d.host_name, d.cluster_name, coalesce(critical, 0)::BIGINT AS critical,
       coalesce(warn, 0)::BIGINT AS warn, coalesce(ok, 0)::BIGINT AS ok,
       CASE WHEN coalesce(critical, 0) > 0 THEN 'CRITICAL' WHEN coalesce(warn, 0) > 0 THEN 'WARN' ELSE 'OK' END AS worst
FROM db_instances d LEFT JOIN counts USING (instance_id)

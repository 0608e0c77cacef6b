-- The log after adding run 'run-20261201': other runs unchanged (repeats kept) plus the new run.
SELECT run_id, instance_id, log_id, check_name, severity, finding, recommendation, checked_at
FROM finding_log WHERE run_id <> 'run-20261201'
UNION ALL
SELECT 'run-20261201' AS run_id, instance_id, log_id, check_name, severity, finding, recommendation,
       TIMESTAMP '2026-12-01 00:00:00' AS checked_at
FROM (
  -- The whole diagnostic suite at 2026-12-01 as one findings table, numbered per instance.
  WITH s AS (
    SELECT * FROM statement_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
  ), sn AS (
    SELECT s.* FROM s JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY 1) m
    USING (instance_id, snapshot_at)
    QUALIFY row_number() OVER (PARTITION BY s.instance_id, s.queryid ORDER BY s.stat_id) = 1
  ), slow AS (
    SELECT instance_id, calls,
           CAST((((total_exec_time * 1000)::HUGEINT * 2 + 10 * calls) // (20 * calls))::DECIMAL(38,0) * 0.01
                AS DECIMAL(20,2)) AS avg_ms,
           CASE WHEN shared_blks_hit + shared_blks_read = 0 THEN NULL
                ELSE ((20000 * shared_blks_hit::HUGEINT + shared_blks_hit + shared_blks_read)
                      // (2 * (shared_blks_hit::HUGEINT + shared_blks_read))) END AS hit_h,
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
           CASE WHEN t.h + t.r > 0 THEN (20000 * t.h + t.h + t.r) // (2 * (t.h + t.r)) END AS th,
           CASE WHEN i.h + i.r > 0 THEN (20000 * i.h + i.h + i.r) // (2 * (i.h + i.r)) END AS ih
    FROM (SELECT DISTINCT instance_id FROM db_instances) d
    LEFT JOIN t USING (instance_id) LEFT JOIN i USING (instance_id)
  ), cache AS (
    SELECT instance_id,
           CASE WHEN th IS NULL THEN '0' ELSE CAST(th::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2))::VARCHAR END AS t_text,
           CASE WHEN ih IS NULL THEN '0' ELSE CAST(ih::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2))::VARCHAR END AS i_text,
           CAST(((coalesce(th, 0) + coalesce(ih, 0) + 1) // 2)::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) AS overall
    FROM pct
  ), bl AS (
    SELECT instance_id, relname, n_dead_tup,
           CAST(((20000 * n_dead_tup::HUGEINT + n_live_tup) // (2 * n_live_tup::HUGEINT))::DECIMAL(38,0) * 0.01
                AS DECIMAL(20,2)) AS bloat_pct,
           row_number() OVER (PARTITION BY instance_id ORDER BY n_dead_tup DESC, schemaname, relname) AS rnk
    FROM tn WHERE n_live_tup > 100
  ), l AS (SELECT DISTINCT ON (capture_id, line_no) * FROM plan_lines),
  seqcap AS (SELECT capture_id FROM l GROUP BY capture_id HAVING bool_or(line ILIKE '%Seq Scan%')),
  allf AS (
    SELECT instance_id, 1 AS sec, rnk::DOUBLE AS n, '' AS s1, '' AS s2,
           'slow_query_' || rnk AS check_name,
           CASE WHEN avg_ms > 1000 THEN 'CRITICAL' WHEN avg_ms > 500 THEN 'WARN' ELSE 'OK' END AS severity,
           'Query averaging ' || avg_ms::VARCHAR || 'ms over ' || calls || ' calls' AS finding,
           CASE WHEN coalesce(hit_h, 0) < 9500
                THEN 'Low cache hit: review shared_buffers and working set size.'
                ELSE 'Review predicates and add/selective indexes where needed.' END AS recommendation
    FROM slow WHERE rnk <= 15
    UNION ALL
    SELECT instance_id, 2, -index_bytes::DOUBLE, schemaname, indexrelname, 'unused_index', 'WARN',
           'Index ' || indexrelname || ' on ' || relname || ' (' ||
           CASE WHEN index_bytes < 10240 THEN index_bytes::VARCHAR || ' bytes'
                WHEN (index_bytes >> 9) < 20479 THEN (((index_bytes >> 9) + 1) // 2)::VARCHAR || ' kB'
                WHEN (index_bytes >> 19) < 20479 THEN (((index_bytes >> 19) + 1) // 2)::VARCHAR || ' MB'
                WHEN (index_bytes >> 29) < 20479 THEN (((index_bytes >> 29) + 1) // 2)::VARCHAR || ' GB'
                WHEN (index_bytes >> 39) < 20479 THEN (((index_bytes >> 39) + 1) // 2)::VARCHAR || ' TB'
                ELSE (((index_bytes >> 49) + 1) // 2)::VARCHAR || ' PB' END
           || ') has never been scanned',
           'Consider DROP INDEX ' || indexrelname || '; after workload validation.'
    FROM ixn WHERE idx_scan = 0 AND indexrelname NOT LIKE '%_pkey'
    UNION ALL
    SELECT instance_id, 3, -seq_scan::DOUBLE, relname, '', 'high_seq_scan',
           CASE WHEN seq_scan > 1000 THEN 'CRITICAL' ELSE 'WARN' END,
           'Table ' || relname || ' has ' || seq_scan || ' sequential scans vs ' || idx_scan || ' index scans',
           'Review query predicates and add selective index strategy.'
    FROM tn
    WHERE schemaname = 'public' AND seq_scan > 10 AND idx_scan < seq_scan // 2
      AND EXISTS (SELECT 1 FROM table_catalog c WHERE c.instance_id = tn.instance_id
                  AND c.schemaname = tn.schemaname AND c.tablename = tn.relname)
    UNION ALL
    SELECT instance_id, 4, 0, '', '', 'cache_hit_ratio', sev,
           'Table hit: ' || t_text || '% | Index hit: ' || i_text || '% | Overall: ' || overall::VARCHAR || '%',
           CASE sev WHEN 'OK' THEN 'Cache performance is healthy.'
                    WHEN 'WARN' THEN 'Consider increasing shared_buffers and monitor I/O.'
                    ELSE 'Increase shared_buffers promptly; excessive disk reads observed.' END
    FROM (SELECT *, CASE WHEN overall >= 99 THEN 'OK' WHEN overall >= 95 THEN 'WARN' ELSE 'CRITICAL' END AS sev
          FROM cache)
    UNION ALL
    SELECT instance_id, 5, rnk::DOUBLE, '', '', 'table_bloat_' || relname,
           CASE WHEN bloat_pct > 50 THEN 'CRITICAL' ELSE 'WARN' END,
           relname || ' has ' || bloat_pct::VARCHAR || '% bloat (' || n_dead_tup || ' dead rows)',
           'Run VACUUM ANALYZE ' || relname || '; consider VACUUM FULL during maintenance for severe bloat.'
    FROM bl WHERE rnk <= 10 AND bloat_pct > 20
    UNION ALL
    SELECT c.instance_id, 6, c.capture_id::DOUBLE, '', '', 'query_plan_analysis', 'WARN',
           'Sequential scan found in query: ' || left(c.query, 100),
           'Add/selectively tune indexes for filter and join columns.'
    FROM plan_captures c JOIN seqcap USING (capture_id) WHERE c.error IS NULL
    UNION ALL
    SELECT instance_id, 6, capture_id::DOUBLE, '', '', 'query_plan_analysis_error', 'CRITICAL',
           'Failed to analyze query plan: ' || left(error, 300),
           'Validate SQL syntax and permissions, then retry.'
    FROM plan_captures WHERE error IS NOT NULL
  )
  SELECT instance_id,
         row_number() OVER (PARTITION BY instance_id ORDER BY sec, n, s1, s2, check_name, finding)::BIGINT AS log_id,
         check_name, severity, finding, recommendation
  FROM allf
) rd

-- Slow statements with their mean time elsewhere, their cache use and troubled tables.
WITH ex AS (
  SELECT DISTINCT ON (exec_id) *, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(query, '''[^'']*(?:''''[^'']*)*''', '?', 'g'),
           '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'), '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'), '\s+', ' ', 'g')) AS fp
  FROM query_log WHERE error IS NULL AND exec_us >= 0
), stats AS (
  SELECT instance_id, fp AS query, count(*) AS calls, sum(exec_us)::DECIMAL(38,0) AS us,
         sum(coalesce(shared_blks_hit, 0)) AS hit, sum(coalesce(shared_blks_read, 0)) AS read
  FROM ex GROUP BY ALL
), fleet AS (
  SELECT query, sum(calls) AS calls, sum(us) AS us FROM stats GROUP BY query
), snap AS (
  SELECT DISTINCT t.* FROM table_stats t
  JOIN (SELECT instance_id, max(snapshot_at) AS snapshot_at FROM table_stats
        WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00' GROUP BY instance_id) USING (instance_id, snapshot_at)
  WHERE schemaname = 'public'
), scanned AS (
  SELECT instance_id, relname FROM snap WHERE seq_scan > 10 AND idx_scan < seq_scan // 2
    AND EXISTS (SELECT 1 FROM table_catalog c WHERE c.instance_id = snap.instance_id AND c.schemaname = 'public' AND c.tablename = relname)
), bloated AS (
  SELECT instance_id, relname FROM snap WHERE n_live_tup > 100 AND 20000 * n_dead_tup::HUGEINT >= 4001 * n_live_tup::HUGEINT
), slow AS (
  SELECT s.*, f.calls - s.calls AS other_calls, f.us - s.us AS other_us,
         list_transform(regexp_extract_all(lower(s.query), '(\b(from|join)|^update)\s+([\w.]+)', 3),
                        lambda n: regexp_replace(n, '^public\.', '')) AS names
  FROM stats s JOIN fleet f USING (query) WHERE s.calls >= 3 AND s.us >= 50000 * s.calls
)
SELECT instance_id, query, calls, us::DOUBLE / 1000 / calls AS avg_ms,
       CASE WHEN other_calls > 0 THEN other_us::DOUBLE / 1000 / other_calls END AS elsewhere_avg_ms,
       hit + read = 0 OR 20000 * hit < 18999 * (hit + read) AS low_cache,
       coalesce((SELECT string_agg(DISTINCT relname, ', ' ORDER BY relname) FROM scanned t
                 WHERE t.instance_id = slow.instance_id AND list_contains(names, relname)), '') AS scanned_tables,
       coalesce((SELECT string_agg(DISTINCT relname, ', ' ORDER BY relname) FROM bloated t
                 WHERE t.instance_id = slow.instance_id AND list_contains(names, relname)), '') AS bloated_tables
FROM slow

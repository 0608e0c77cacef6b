-- Heavy sequential scanning graded: CRITICAL above 1000 sequential scans, else WARN.
WITH s AS (
  SELECT DISTINCT * FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), newest AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY instance_id
), snap AS (
  SELECT s.* FROM s JOIN newest USING (instance_id, snapshot_at)
)
SELECT instance_id, relname, 'high_seq_scan' AS check_name,
       CASE WHEN seq_scan > 1000 THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       'Table ' || relname || ' has ' || seq_scan || ' sequential scans vs ' || idx_scan || ' index scans' AS finding,
       'Review query predicates and add selective index strategy.' AS recommendation
FROM snap
WHERE schemaname = 'public' AND seq_scan > 10 AND idx_scan < seq_scan // 2
  AND EXISTS (SELECT 1 FROM table_catalog c
              WHERE c.instance_id = snap.instance_id AND c.schemaname = snap.schemaname
                AND c.tablename = snap.relname)

-- Per instance, unused non-primary-key indexes and the bytes dropping them would free.
WITH s AS (
  SELECT DISTINCT * FROM index_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), newest AS (
  SELECT instance_id, max(snapshot_at) AS snapshot_at FROM s GROUP BY instance_id
), snap AS (
  SELECT s.* FROM s JOIN newest USING (instance_id, snapshot_at)
), per AS (
  SELECT instance_id,
    count(*) FILTER (WHERE idx_scan = 0 AND indexrelname NOT LIKE '%_pkey') AS unused_indexes,
    sum(CASE WHEN idx_scan = 0 AND indexrelname NOT LIKE '%_pkey' THEN index_bytes ELSE 0 END) AS unused_bytes,
    sum(index_bytes) AS total_index_bytes
  FROM snap GROUP BY instance_id
)
SELECT i.instance_id, coalesce(unused_indexes, 0)::BIGINT AS unused_indexes,
       coalesce(unused_bytes, 0)::BIGINT AS unused_bytes,
       coalesce(total_index_bytes, 0)::BIGINT AS total_index_bytes
FROM (SELECT DISTINCT instance_id FROM db_instances) i LEFT JOIN per USING (instance_id)

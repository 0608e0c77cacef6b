-- Per tuned query, the newest successful before and after captures side by side.
WITH c AS (
  SELECT capture_id, query_id, captured_at,
         CASE WHEN lower(trim(phase)) IN ('before', 'after') THEN lower(trim(phase)) END AS phase
  FROM plan_captures WHERE error IS NULL
), picked AS (
  SELECT query_id, phase, arg_max(capture_id, (captured_at, capture_id)) AS capture_id
  FROM c WHERE phase IS NOT NULL GROUP BY query_id, phase
), l AS (SELECT DISTINCT ON (capture_id, line_no) * FROM plan_lines),
m AS (
  SELECT capture_id,
         bool_or(line ILIKE '%Seq Scan%') AS seq,
         max(CASE WHEN regexp_matches(line, 'Execution Time: ([0-9]+(\.[0-9]+)?) ms')
                  THEN regexp_extract(line, 'Execution Time: ([0-9]+(\.[0-9]+)?) ms', 1)::DOUBLE END) AS ms,
         sum(CASE WHEN contains(line, 'Rows Removed by Filter: ')
                  THEN regexp_extract(line, 'Rows Removed by Filter: ([0-9]+)', 1)::BIGINT END)::BIGINT AS removed
  FROM l GROUP BY capture_id
), pm AS (
  SELECT p.query_id, p.phase, p.capture_id, coalesce(m.seq, false) AS seq, m.ms, m.removed
  FROM picked p LEFT JOIN m USING (capture_id)
)
SELECT query_id,
  max(CASE WHEN phase = 'before' THEN capture_id END) AS before_capture_id,
  max(CASE WHEN phase = 'after' THEN capture_id END) AS after_capture_id,
  bool_or(CASE WHEN phase = 'before' THEN seq END) AS before_seq_scan,
  bool_or(CASE WHEN phase = 'after' THEN seq END) AS after_seq_scan,
  max(CASE WHEN phase = 'before' THEN ms END) AS before_ms,
  max(CASE WHEN phase = 'after' THEN ms END) AS after_ms,
  max(CASE WHEN phase = 'before' THEN removed END) AS before_rows_removed,
  max(CASE WHEN phase = 'after' THEN removed END) AS after_rows_removed,
  CASE WHEN max(CASE WHEN phase = 'after' THEN ms END) <> 0
       THEN max(CASE WHEN phase = 'before' THEN ms END) / max(CASE WHEN phase = 'after' THEN ms END) END AS speedup
FROM pm GROUP BY query_id

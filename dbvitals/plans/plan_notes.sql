-- One note per detected plan feature, plus a note when no scan node matched.
WITH l AS (SELECT DISTINCT ON (capture_id, line_no) * FROM plan_lines),
f AS (
  SELECT capture_id,
    bool_or(line ILIKE '%Seq Scan%') AS s,
    bool_or(line ILIKE '%Index Scan%' OR line ILIKE '%Index Only Scan%') AS i,
    bool_or(line ILIKE '%Bitmap Heap Scan%' OR line ILIKE '%Bitmap Index Scan%') AS b,
    bool_or(line ILIKE '%Hash Join%' OR line ILIKE '%Nested Loop%' OR line ILIKE '%Merge Join%') AS j,
    bool_or(line ILIKE '%Sort%') AS o
  FROM l GROUP BY capture_id
), flags AS (
  SELECT c.capture_id, coalesce(s, false) AS s, coalesce(i, false) AS i, coalesce(b, false) AS b,
         coalesce(j, false) AS j, coalesce(o, false) AS o
  FROM plan_captures c LEFT JOIN f USING (capture_id) WHERE c.error IS NULL
)
SELECT capture_id, 'seq_scan' AS kind, 'WARN' AS severity, 'Sequential Scan detected on at least one node.' AS note FROM flags WHERE s
UNION ALL SELECT capture_id, 'index', 'OK', 'Index access path detected.' FROM flags WHERE i
UNION ALL SELECT capture_id, 'bitmap', 'INFO', 'Bitmap access path detected.' FROM flags WHERE b
UNION ALL SELECT capture_id, 'join', 'INFO', 'Join strategy detected (Hash/Nested/Merge).' FROM flags WHERE j
UNION ALL SELECT capture_id, 'sort', 'INFO', 'Sort node detected; validate work_mem for large sorts.' FROM flags WHERE o
UNION ALL SELECT capture_id, 'no_scan', 'INFO', 'No scan node matched, inspect full plan text.' FROM flags WHERE NOT (s OR i OR b)

-- Five flags per successful capture from case-insensitive substrings of its plan lines.
WITH l AS (SELECT DISTINCT ON (capture_id, line_no) * FROM plan_lines),
f AS (
  SELECT capture_id,
    bool_or(line ILIKE '%Seq Scan%') AS s,
    bool_or(line ILIKE '%Index Scan%' OR line ILIKE '%Index Only Scan%') AS i,
    bool_or(line ILIKE '%Bitmap Heap Scan%' OR line ILIKE '%Bitmap Index Scan%') AS b,
    bool_or(line ILIKE '%Hash Join%' OR line ILIKE '%Nested Loop%' OR line ILIKE '%Merge Join%') AS j,
    bool_or(line ILIKE '%Sort%') AS o
  FROM l GROUP BY capture_id
)
SELECT c.capture_id, c.instance_id, c.query_id,
       coalesce(s, false) AS has_seq_scan, coalesce(i, false) AS has_index,
       coalesce(b, false) AS has_bitmap, coalesce(j, false) AS has_join, coalesce(o, false) AS has_sort
FROM plan_captures c LEFT JOIN f USING (capture_id)
WHERE c.error IS NULL

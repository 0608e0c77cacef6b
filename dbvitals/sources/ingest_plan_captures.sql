-- One clean row per capture with normalised phase, line count and plan text.
WITH l AS (SELECT DISTINCT ON (capture_id, line_no) * FROM plan_lines),
t AS (
  SELECT capture_id, count(*)::INTEGER AS line_count, string_agg(line, chr(10) ORDER BY line_no) AS plan_text
  FROM l GROUP BY capture_id
)
SELECT c.capture_id, c.instance_id, c.query_id, c.captured_at,
       CASE WHEN lower(trim(c.phase)) IN ('before', 'after') THEN lower(trim(c.phase)) END AS phase,
       c.query, c.error, coalesce(t.line_count, 0)::INTEGER AS line_count, t.plan_text
FROM plan_captures c LEFT JOIN t USING (capture_id)

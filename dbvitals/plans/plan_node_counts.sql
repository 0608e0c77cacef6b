-- Plan node types per instance in successful captures, with the plans containing each.
WITH l AS (SELECT DISTINCT ON (capture_id, line_no) * FROM plan_lines),
n AS (
  SELECT l.capture_id, c.instance_id,
         regexp_extract(line, '^\s*(?:->\s*)?(.*?)(?:  \(| on | using |$)', 1) AS node_type
  FROM l JOIN plan_captures c USING (capture_id)
  WHERE c.error IS NULL AND (l.line_no = 1 OR starts_with(ltrim(l.line), '->'))
)
SELECT instance_id, node_type, count(*)::BIGINT AS nodes, count(DISTINCT capture_id)::BIGINT AS plans
FROM n GROUP BY instance_id, node_type

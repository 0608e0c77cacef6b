-- One WARN per successful capture whose plan has a sequential scan.
WITH l AS (SELECT DISTINCT ON (capture_id, line_no) * FROM plan_lines),
seq AS (SELECT capture_id FROM l GROUP BY capture_id HAVING bool_or(line ILIKE '%Seq Scan%'))
SELECT c.capture_id, c.instance_id, 'query_plan_analysis' AS check_name, 'WARN' AS severity,
       'Sequential scan found in query: ' || left(c.query, 100) AS finding,
       'Add/selectively tune indexes for filter and join columns.' AS recommendation
FROM plan_captures c JOIN seq USING (capture_id)
WHERE c.error IS NULL

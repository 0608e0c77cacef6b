-- Findings that appeared or disappeared between each instance's two latest runs.
WITH f AS (SELECT DISTINCT ON (run_id, instance_id, log_id) * FROM finding_log),
runs AS (
  SELECT instance_id, run_id,
         row_number() OVER (PARTITION BY instance_id ORDER BY run_id DESC) AS pos,
         count(*) OVER (PARTITION BY instance_id) AS n
  FROM (SELECT DISTINCT instance_id, run_id FROM f)
), recent AS (
  SELECT f.*, runs.pos FROM f JOIN runs USING (instance_id, run_id) WHERE runs.n >= 2 AND runs.pos <= 2
), per AS (
  SELECT instance_id, check_name, finding, pos, any_value(run_id) AS run_id,
         max(CASE severity WHEN 'CRITICAL' THEN 3 WHEN 'WARN' THEN 2 WHEN 'OK' THEN 1 ELSE 0 END) AS w
  FROM recent GROUP BY instance_id, check_name, finding, pos
), only_one AS (
  SELECT instance_id, check_name, finding, min(pos) AS pos, any_value(run_id) AS run_id, any_value(w) AS w
  FROM per GROUP BY instance_id, check_name, finding HAVING count(*) = 1
)
SELECT instance_id, check_name, finding,
       CASE WHEN pos = 1 THEN 'new' ELSE 'resolved' END AS change,
       CASE w WHEN 3 THEN 'CRITICAL' WHEN 2 THEN 'WARN' WHEN 1 THEN 'OK' END AS severity,
       run_id
FROM only_one

-- Findings present in each of an instance's last four runs, with their streak.
WITH f AS (SELECT DISTINCT ON (run_id, instance_id, log_id) * FROM finding_log),
runs AS (
  SELECT instance_id, run_id,
         row_number() OVER (PARTITION BY instance_id ORDER BY run_id DESC) AS pos,
         count(*) OVER (PARTITION BY instance_id) AS n
  FROM (SELECT DISTINCT instance_id, run_id FROM f)
), present AS (
  SELECT DISTINCT f.instance_id, f.run_id, f.check_name, f.finding, runs.pos
  FROM f JOIN runs USING (instance_id, run_id) WHERE runs.n >= 4
), g AS (
  SELECT *, pos - row_number() OVER (PARTITION BY instance_id, check_name, finding ORDER BY pos) AS gap
  FROM present
)
SELECT instance_id, check_name, finding, count(*)::INTEGER AS streak, arg_max(run_id, pos) AS first_run_id
FROM g WHERE gap = 0
GROUP BY instance_id, check_name, finding HAVING count(*) >= 4

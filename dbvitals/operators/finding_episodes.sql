-- Unbroken series of an instance's runs that report one problem, figures masked.
WITH f AS (SELECT DISTINCT ON (run_id, instance_id, log_id) * FROM finding_log),
runs AS (
  SELECT instance_id, run_id, row_number() OVER (PARTITION BY instance_id ORDER BY run_id) AS pos,
         max(run_id) OVER (PARTITION BY instance_id) AS latest
  FROM (SELECT DISTINCT instance_id, run_id FROM f)
), p AS (
  SELECT instance_id, check_name, run_id, min(severity) AS severity,
         regexp_replace(finding, '(^|[^\pL\pN_])\d+(\.\d+)?( (bytes|kB|MB|GB|TB|PB)\b)?', '\1?', 'g') AS problem
  FROM f WHERE severity IN ('WARN', 'CRITICAL') GROUP BY ALL
), s AS (
  SELECT p.*, pos, latest,
         pos - row_number() OVER (PARTITION BY instance_id, check_name, problem ORDER BY pos) AS series
  FROM p JOIN runs USING (instance_id, run_id)
)
SELECT instance_id, check_name, problem, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(*)::INTEGER AS runs, min(severity) AS worst_severity, max(run_id) = any_value(latest) AS is_open
FROM s GROUP BY instance_id, check_name, problem, series

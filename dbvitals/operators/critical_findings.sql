-- All CRITICAL findings, each once.
WITH f AS (SELECT DISTINCT ON (run_id, instance_id, log_id) * FROM finding_log)
SELECT run_id, instance_id, log_id, check_name, severity, finding, recommendation, checked_at
FROM f WHERE severity = 'CRITICAL'

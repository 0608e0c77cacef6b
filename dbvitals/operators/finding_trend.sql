-- Findings and affected instances per run and severity.
WITH f AS (SELECT DISTINCT ON (run_id, instance_id, log_id) * FROM finding_log)
SELECT run_id, severity, count(*)::BIGINT AS findings, count(DISTINCT instance_id)::BIGINT AS instances
FROM f GROUP BY run_id, severity

-- Findings per severity over the whole log, each finding once.
WITH f AS (SELECT DISTINCT ON (run_id, instance_id, log_id) * FROM finding_log)
SELECT severity, count(*)::BIGINT AS count FROM f GROUP BY severity ORDER BY severity NULLS LAST

-- The twenty newest CRITICAL and WARN findings.
WITH f AS (SELECT DISTINCT ON (run_id, instance_id, log_id) * FROM finding_log),
r AS (
  SELECT *, row_number() OVER (ORDER BY checked_at DESC NULLS FIRST, log_id DESC NULLS FIRST,
                                        instance_id NULLS LAST, run_id NULLS LAST) AS rnk
  FROM f WHERE severity IN ('CRITICAL', 'WARN')
)
SELECT rnk::INTEGER AS rank, run_id, instance_id, log_id, check_name, severity, finding, recommendation
FROM r WHERE rnk <= 20 ORDER BY rnk

-- The whole findings log, newest first, numbered over that order.
WITH f AS (SELECT DISTINCT ON (run_id, instance_id, log_id) * FROM finding_log)
SELECT run_id, instance_id, log_id, check_name, severity, finding, recommendation, checked_at,
       row_number() OVER (ORDER BY checked_at DESC NULLS FIRST, log_id DESC NULLS FIRST,
                                   instance_id NULLS LAST, run_id NULLS LAST)::BIGINT AS rank
FROM f ORDER BY rank

-- One CRITICAL per failed capture, quoting the first 300 characters of the error.
SELECT capture_id, instance_id, 'query_plan_analysis_error' AS check_name, 'CRITICAL' AS severity,
       'Failed to analyze query plan: ' || left(error, 300) AS finding,
       'Validate SQL syntax and permissions, then retry.' AS recommendation
FROM plan_captures WHERE error IS NOT NULL

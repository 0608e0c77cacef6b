-- Statements whose mean time per call in the newest counter interval is at least double the one before.
WITH s AS (
  SELECT * FROM statement_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY instance_id, queryid, snapshot_at ORDER BY stat_id) = 1
), p AS (
  SELECT *, lag(snapshot_at) OVER w AS prev_at, lag(calls) OVER w AS p_calls,
         lag(total_exec_time) OVER w AS p_time
  FROM s WINDOW w AS (PARTITION BY instance_id, queryid ORDER BY snapshot_at)
), d AS (
  SELECT instance_id, queryid, snapshot_at,
         CASE WHEN calls < p_calls OR total_exec_time < p_time THEN calls ELSE calls - p_calls END AS dc,
         CASE WHEN calls < p_calls OR total_exec_time < p_time THEN total_exec_time
              ELSE total_exec_time - p_time END AS dt
  FROM p WHERE prev_at IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id, queryid ORDER BY snapshot_at DESC) AS pos
  FROM d WHERE dc > 0
), pair AS (
  SELECT instance_id, queryid,
         max(CASE WHEN pos = 1 THEN snapshot_at END) AS snapshot_at,
         max(CASE WHEN pos = 2 THEN dc END) AS prior_calls,
         max(CASE WHEN pos = 1 THEN dc END) AS recent_calls,
         max(CASE WHEN pos = 2 THEN dt::DOUBLE / dc END) AS prior_avg_ms,
         max(CASE WHEN pos = 1 THEN dt::DOUBLE / dc END) AS recent_avg_ms
  FROM r WHERE pos <= 2 GROUP BY instance_id, queryid
), texts AS (
  SELECT instance_id, queryid, arg_max(query, (snapshot_at, query)) AS query FROM s GROUP BY 1, 2
)
SELECT pair.instance_id, pair.queryid, texts.query, snapshot_at, prior_calls, recent_calls,
       prior_avg_ms, recent_avg_ms, recent_avg_ms / prior_avg_ms AS slowdown
FROM pair JOIN texts USING (instance_id, queryid)
WHERE prior_calls >= 5 AND recent_calls >= 5 AND prior_avg_ms > 0 AND recent_avg_ms >= 2.0 * prior_avg_ms

-- Series of hours with over three times the usual load, and the statement behind most of it.
WITH ex AS (
  SELECT DISTINCT ON (exec_id) instance_id, date_trunc('hour', executed_at) AS hour, exec_us,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(query, '''[^'']*(?:''''[^'']*)*''', '?', 'g'),
           '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'), '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'), '\s+', ' ', 'g')) AS fp
  FROM query_log WHERE exec_us >= 0
), ranges AS (
  SELECT instance_id, min(hour) AS lo, max(hour) AS hi FROM ex GROUP BY instance_id
), hours AS (
  SELECT instance_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM ranges
), loads AS (
  SELECT h.instance_id, h.hour, coalesce(sum(exec_us), 0) AS load FROM hours h LEFT JOIN ex USING (instance_id, hour) GROUP BY ALL
), flagged AS (
  SELECT *, load * count(*) OVER (PARTITION BY instance_id) > 3 * sum(load) OVER (PARTITION BY instance_id) AS busy FROM loads
), numbered AS (
  SELECT *, count(*) FILTER (NOT busy) OVER (PARTITION BY instance_id ORDER BY hour) AS series FROM flagged
), parts AS (
  SELECT instance_id, series, fp, sum(exec_us) AS us FROM numbered JOIN ex USING (instance_id, hour) WHERE busy GROUP BY ALL
), main AS (
  SELECT DISTINCT ON (instance_id, series) * FROM parts ORDER BY instance_id, series, us DESC, fp
), total AS (
  SELECT instance_id, series, min(hour) AS start_at, max(hour) + INTERVAL 1 HOUR AS end_at, count(*) AS executions, sum(exec_us) AS load
  FROM numbered JOIN ex USING (instance_id, hour) WHERE busy GROUP BY ALL
)
SELECT instance_id, start_at, end_at, executions, CAST(load::DECIMAL(38,0) * 0.001 AS DECIMAL(20,3)) AS total_exec_ms,
       fp AS main_query, us::DOUBLE / load AS main_share
FROM total JOIN main USING (instance_id, series)

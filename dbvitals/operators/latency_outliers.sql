-- Executions more than three population standard deviations above their fingerprint's mean.
WITH ex AS (SELECT DISTINCT ON (exec_id) * FROM query_log WHERE error IS NULL AND exec_us >= 0),
fp AS (
  SELECT exec_id, instance_id, exec_us,
         trim(regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(query, '''[^'']*(?:''''[^'']*)*''', '?', 'g'),
               '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
             '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
           '\s+', ' ', 'g')) AS query
  FROM ex
), st AS (
  SELECT instance_id, query, count(*) AS n, avg(exec_us) AS mean_us, stddev_pop(exec_us) AS sd
  FROM fp GROUP BY instance_id, query
)
SELECT fp.exec_id, fp.instance_id, fp.query, fp.exec_us, st.mean_us, (fp.exec_us - st.mean_us) / st.sd AS zscore
FROM fp JOIN st USING (instance_id, query)
WHERE st.n >= 30 AND st.sd > 0 AND fp.exec_us > st.mean_us + 3 * st.sd

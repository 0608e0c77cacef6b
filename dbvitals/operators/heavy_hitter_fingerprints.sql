-- Fingerprints that make up at least 1% of all executions across the fleet.
WITH ex AS (SELECT DISTINCT ON (exec_id) * FROM query_log),
fp AS (
  SELECT trim(regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(query, '''[^'']*(?:''''[^'']*)*''', '?', 'g'),
               '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
             '(^|[^\w$])\d+(\.\d+)?([^\w$]|$)', '\1?\3', 'g'),
           '\s+', ' ', 'g')) AS query
  FROM ex
)
SELECT query, count(*)::BIGINT AS executions FROM fp GROUP BY query
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ex)

-- Least-squares dead-row growth per table and the days until bloat passes 20% of live rows.
WITH s AS (
  SELECT DISTINCT * FROM table_stats WHERE snapshot_at <= TIMESTAMP '2026-12-01 00:00:00'
), f AS (
  SELECT instance_id, schemaname, relname, count(*) AS n,
         regr_slope(n_dead_tup::DOUBLE, (epoch_us(snapshot_at) - epoch_us(TIMESTAMP '2026-12-01 00:00:00')) / 86400000000.0) AS slope_per_day,
         arg_max(n_live_tup, snapshot_at) AS live, arg_max(n_dead_tup, snapshot_at) AS dead
  FROM s GROUP BY instance_id, schemaname, relname
)
SELECT instance_id, schemaname, relname, slope_per_day,
       CASE WHEN 5 * dead > live THEN 0.0
            WHEN slope_per_day > 0 THEN (0.2 * live - dead) / slope_per_day END AS days_to_20pct
FROM f WHERE n >= 3 AND live > 100

"""Ready-to-run jobs: each reads the exported tables under a folder and runs one query.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet table per
name (``root/query_log.parquet`` and so on) and returns a DataFrame. Writing jobs
put their tables in a fresh folder under the session's shared folder (see
``dbvitals.session.shared_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.operators import (
    cache,
    clusters,
    incidents,
    indexes,
    layout,
    maintenance,
    orders,
    quality,
    replication,
    reports,
    seed,
    statements,
    suite,
    tables,
    trends,
    tuning,
    workload,
)
from dbvitals.functions.exprs import CURRENT_SNAPSHOT
from dbvitals.plans import analysis
from dbvitals.schemas import SHOP_ORDERS, TABLES
from dbvitals.session import fresh_path
from dbvitals.sources import current_state, customers, findings_log, ingest, snapshots, statement_totals
from dbvitals.sources.tables import load_table as load_files
from dbvitals.sources.tables import read_table, spread_thin_scan, table_path
from dbvitals.streaming import telemetry

AS_OF = dt.datetime(2026, 12, 1)
WINDOW_START = dt.datetime(2026, 9, 1)
RUN_ID = "run-20261201"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _fingerprinted_log(spark: SparkSession, root: str) -> DataFrame:
    """query_log for queries that fingerprint every statement (regular expressions
    over the text), spread over all cores when the export has few splits."""
    return spread_thin_scan(read_table(spark, root, "query_log"))


def _stream_source(root: str, name: str) -> str:
    return ingest.single_file_glob(table_path(root, name))


def _telemetry(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ["db_instances", "statement_stats", "table_catalog", "table_stats", "index_stats",
             "plan_captures", "plan_lines"]
    return {n: _t(spark, root, n) for n in names}


# Order lookups -------------------------------------------------------------

def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the chosen customers in [as_of - days, as_of] with one status."""
    return orders.customer_orders(_t(spark, root, "shop_orders"), _t(spark, root, "shop_customers"),
                                  _t(spark, root, "shop_products"), as_of=AS_OF)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer 1's DELIVERED orders, newest first, NULL dates first."""
    return orders.customer_order_history(_t(spark, root, "shop_orders"), customer_id=1)


def orders_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """All orders of customer 1 (the busiest), any status, unordered."""
    return orders.orders_by_customer(_t(spark, root, "shop_orders"), [1])


# Statements ----------------------------------------------------------------

def statement_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Roll successful executions up per instance and statement fingerprint."""
    return statements.statement_fingerprints(_fingerprinted_log(spark, root))


def slow_queries(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, the slowest statements of its newest counter snapshot."""
    return statements.slow_queries(_t(spark, root, "statement_stats"), as_of=AS_OF)


def slow_query_findings(spark: SparkSession, root: str) -> DataFrame:
    """Grade each slow statement by its rounded mean and advise by cache hit."""
    return statements.slow_query_findings(slow_queries(spark, root))


def slow_statements_from_log(spark: SparkSession, root: str) -> DataFrame:
    """The slow-statement rule applied to counters rolled up from raw executions."""
    return statements.slow_statements_from_log(_fingerprinted_log(spark, root))


def statement_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Work done between consecutive snapshots of each statement, resets handled."""
    return statements.statement_counter_deltas(_t(spark, root, "statement_stats"))


# Indexes -------------------------------------------------------------------

def unused_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Never-scanned, non-primary-key indexes of each instance, largest first."""
    return indexes.unused_indexes(_t(spark, root, "index_stats"), AS_OF)


def unused_index_findings(spark: SparkSession, root: str) -> DataFrame:
    """One WARN per unused index, advising to drop it after validating the workload."""
    return indexes.unused_index_findings(
        indexes.unused_indexes(_t(spark, root, "index_stats"), AS_OF, ordered=False))


def top_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, the most scanned indexes (primary keys and idle ones included)."""
    return indexes.top_indexes(_t(spark, root, "index_stats"), as_of=AS_OF)


def index_usage(spark: SparkSession, root: str) -> DataFrame:
    """Scan counters of shop_orders_pkey on every instance that has it."""
    return indexes.index_usage(_t(spark, root, "index_stats"), "shop_orders_pkey", AS_OF)


def index_usage_like(spark: SparkSession, root: str) -> DataFrame:
    """Name, scans and readable size of every index named like idx_shop_orders%."""
    return indexes.index_usage_like(_t(spark, root, "index_stats"), "idx_shop_orders%", AS_OF)


def reclaimable_index_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, how many unused indexes exist and the bytes dropping them frees."""
    return indexes.reclaimable_index_bytes(_t(spark, root, "index_stats"),
                                           _t(spark, root, "db_instances"), AS_OF)


def idle_indexes_over_window(spark: SparkSession, root: str) -> DataFrame:
    """Indexes whose scan counter never moved between consecutive snapshots."""
    return indexes.idle_indexes_over_window(_t(spark, root, "index_stats"), WINDOW_START, AS_OF)


def index_bloat_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per index, the bytes it grew beyond the growth of its table's live rows."""
    return indexes.index_bloat_estimate(_t(spark, root, "index_stats"), _t(spark, root, "table_stats"), AS_OF)


# Maintenance ---------------------------------------------------------------

def maintenance_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per primary, which indexes to drop and which tables to vacuum, in order."""
    return maintenance.maintenance_plan(*(_t(spark, root, n) for n in ("db_instances", "index_stats", "table_stats", "table_catalog")),
                                        as_of=AS_OF)


def index_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Column sets that statements filter by on tables that are scanned too often."""
    return maintenance.index_candidates(
        statement_fingerprints(spark, root),
        tables.seq_scan_tables(_t(spark, root, "table_catalog"), _t(spark, root, "table_stats"), as_of=AS_OF, ordered=False))


def replica_lag_findings(spark: SparkSession, root: str) -> DataFrame:
    """One finding per replica that lags its current primary by more than five minutes."""
    return replication.replica_lag_findings(_t(spark, root, "replication_stats"), _t(spark, root, "db_instances"), AS_OF)


# Tables --------------------------------------------------------------------

def seq_scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables of schema scanned sequentially far more than by index."""
    return tables.seq_scan_tables(_t(spark, root, "table_catalog"), _t(spark, root, "table_stats"),
                                  as_of=AS_OF)


def seq_scan_findings(spark: SparkSession, root: str) -> DataFrame:
    """CRITICAL above 1000 sequential scans, else WARN."""
    return tables.seq_scan_findings(
        tables.seq_scan_tables(_t(spark, root, "table_catalog"), _t(spark, root, "table_stats"),
                               as_of=AS_OF, ordered=False))


def table_bloat(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, the tables with the most dead rows among those over min_live."""
    return tables.table_bloat(_t(spark, root, "table_stats"), as_of=AS_OF)


def bloat_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings for ranked tables above 20% bloat: CRITICAL above 50%, else WARN."""
    return tables.bloat_findings(table_bloat(spark, root))


def table_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Scans and block reads between consecutive snapshots of each table."""
    return tables.table_counter_deltas(_t(spark, root, "table_stats"))


def table_growth(spark: SparkSession, root: str) -> DataFrame:
    """Change in size, live and dead rows between each table's first and last snapshot."""
    return tables.table_growth(_t(spark, root, "table_stats"), WINDOW_START, AS_OF)


def bloat_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fit dead-row growth per table and estimate the days until bloat passes 20%."""
    return tables.bloat_forecast(_t(spark, root, "table_stats"), AS_OF)


# Cache ---------------------------------------------------------------------

def cache_hit_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Table and index hit percentages per instance and their plain mean."""
    return cache.cache_hit_ratio(_t(spark, root, "db_instances"), _t(spark, root, "table_stats"),
                                 _t(spark, root, "index_stats"), AS_OF)


def cache_findings(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one finding per instance: OK at 99% overall, WARN at 95%, else CRITICAL."""
    ratios = cache.cache_hit_ratio(_t(spark, root, "db_instances"), _t(spark, root, "table_stats"),
                                   _t(spark, root, "index_stats"), AS_OF, with_fallback_flags=True)
    return cache.cache_findings(ratios)


def fleet_cache_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All instances from worst to best overall hit ratio, with cluster and version."""
    return cache.fleet_cache_ranking(cache_hit_ratio(spark, root), _t(spark, root, "db_instances"))


# Plans ---------------------------------------------------------------------

def plan_flags(spark: SparkSession, root: str) -> DataFrame:
    """Five flags per successful capture; a capture without lines is all false."""
    return analysis.plan_flags(_t(spark, root, "plan_captures"), _t(spark, root, "plan_lines"))


def plan_notes(spark: SparkSession, root: str) -> DataFrame:
    """One note per true flag, plus a note when no scan flag is set."""
    return analysis.plan_notes(plan_flags(spark, root))


def plan_findings(spark: SparkSession, root: str) -> DataFrame:
    """One WARN per plan with a sequential scan, quoting the start of its query."""
    return analysis.plan_findings(plan_flags(spark, root), _t(spark, root, "plan_captures"))


def plan_error_findings(spark: SparkSession, root: str) -> DataFrame:
    """One CRITICAL per failed capture, quoting the start of the error."""
    return analysis.plan_error_findings(_t(spark, root, "plan_captures"))


def compare_plans(spark: SparkSession, root: str) -> DataFrame:
    """Before/after comparison per tuned query."""
    return analysis.compare_plans(_t(spark, root, "plan_captures"), _t(spark, root, "plan_lines"))


def plan_node_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide count of plan node types per instance, with plans containing each."""
    return analysis.plan_node_counts(_t(spark, root, "plan_captures"), _t(spark, root, "plan_lines"))


def plan_node_parents(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild each plan's node tree from indentation; attribute time to nodes."""
    return analysis.plan_node_parents(_t(spark, root, "plan_lines"))


# Suite and findings log ----------------------------------------------------

def run_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Every check over the fleet as one findings table, numbered per instance."""
    t = _telemetry(spark, root)
    return suite.run_diagnostics(t["db_instances"], t["statement_stats"], t["table_catalog"],
                                 t["table_stats"], t["index_stats"], t["plan_captures"],
                                 t["plan_lines"], as_of=AS_OF)


def stored_snapshot_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """The suite on telemetry stored by day, reading only the days with newest snapshots."""
    t, work = _telemetry(spark, root), fresh_path(spark, "snapshots")
    for name in ("statement_stats", "table_stats", "index_stats"):
        snapshots.store_snapshots(t[name], f"{work}/{name}", load_id=0)
        t[name] = snapshots.newest_snapshots(spark, f"{work}/{name}", TABLES[name], AS_OF)
    return suite.run_diagnostics(t["db_instances"], t["statement_stats"], t["table_catalog"], t["table_stats"],
                                 t["index_stats"], t["plan_captures"], t["plan_lines"], as_of=CURRENT_SNAPSHOT)


def instance_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, its current findings by severity and the worst severity."""
    return suite.instance_health_scorecard(run_diagnostics(spark, root),
                                           _t(spark, root, "db_instances"))


def severity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Findings per severity over the whole log, alphabetical, NULL last."""
    return reports.severity_summary(_t(spark, root, "finding_log"))


def actionable_findings(spark: SparkSession, root: str) -> DataFrame:
    """The newest CRITICAL and WARN findings."""
    return reports.actionable_findings(_t(spark, root, "finding_log"))


def finding_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole log, newest first, numbered over that order."""
    return reports.finding_history(_t(spark, root, "finding_log"))


def critical_findings(spark: SparkSession, root: str) -> DataFrame:
    """All CRITICAL findings."""
    return reports.critical_findings(_t(spark, root, "finding_log"))


def finding_trend(spark: SparkSession, root: str) -> DataFrame:
    """Findings and affected instances per run and severity (NULL severity grouped)."""
    return reports.finding_trend(_t(spark, root, "finding_log"))


def finding_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken series of runs in which an instance had one problem."""
    return reports.finding_episodes(_t(spark, root, "finding_log"))


def new_and_resolved_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings that appeared or disappeared between each instance's two latest runs."""
    return reports.new_and_resolved_findings(_t(spark, root, "finding_log"))


def recurring_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings present in each of an instance's last k runs, with their streak."""
    return reports.recurring_findings(_t(spark, root, "finding_log"))


def fleet_diagnostic_run(spark: SparkSession, root: str, log_path: str | None = None,
                         run_id: str = RUN_ID) -> DataFrame:
    """Append this run's findings to the log at ``log_path``; return the rows of the run.

    The log is made if it doesn't exist; without a path it is a new one. Other runs'
    files stay as they are, and a repeated ``run_id`` replaces itself.
    """
    log_path = log_path or fresh_path(spark, "finding_log")
    log = findings_log.append_findings(run_diagnostics(spark, root), log_path, run_id, AS_OF)
    return log.where(F.col("run_id") == run_id)


def append_findings(spark: SparkSession, root: str) -> DataFrame:
    """The log after appending this run's findings to a copy of the existing log."""
    log_path = fresh_path(spark, "finding_log")
    findings_log.write_log(_t(spark, root, "finding_log"), log_path)
    return findings_log.append_findings(run_diagnostics(spark, root), log_path, RUN_ID, AS_OF)


# Sources, layout and quality -------------------------------------------------

def load_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed scan of the shop_orders export under its declared schema."""
    return load_files(spark, table_path(root, "shop_orders"), SHOP_ORDERS, "parquet")


def cluster_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write every order to path sorted by customer, newest first, then status."""
    return layout.cluster_orders(_t(spark, root, "shop_orders"), fresh_path(spark, "orders_by_customer"))


def active_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write only PENDING and PROCESSING orders, clustered by customer and newest first."""
    return layout.active_orders(_t(spark, root, "shop_orders"), fresh_path(spark, "active_orders"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every declared constraint, one row per (table, rule, column)."""
    return quality.check_constraints(_t(spark, root, "shop_customers"),
                                     _t(spark, root, "shop_products"), _t(spark, root, "shop_orders"))


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum per column."""
    return quality.profile_table(_t(spark, root, "query_log"))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """profile_table with approximate distinct counts, all in one aggregate pass."""
    return quality.approx_column_profile(_t(spark, root, "query_log"))


def seed_orders(spark: SparkSession, root: str) -> DataFrame:
    """50,000 generated orders of 10,000 customers, priced from shop_products."""
    return seed.seed_orders(spark, _t(spark, root, "shop_products"), n=50_000, n_customers=10_000,
                            as_of=AS_OF, seed=42)


def ingest_query_log(spark: SparkSession, root: str) -> DataFrame:
    """Load shipped executions into a clean, de-duplicated table partitioned by date."""
    work = fresh_path(spark, "ingest_query_log")
    return ingest.ingest_query_log(spark, _stream_source(root, "query_log"), f"{work}/executions",
                                   f"{work}/quarantine", f"{work}/checkpoint",
                                   base_path=root)


def daily_statement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Statement counters per instance, summed from the daily totals that loading the log keeps."""
    work = fresh_path(spark, "statement_totals")
    ingest.ingest_query_log(spark, _stream_source(root, "query_log"), f"{work}/executions", f"{work}/quarantine",
                            f"{work}/checkpoint", base_path=root, totals_path=f"{work}/totals")
    return statement_totals.read_totals(spark, f"{work}/totals")


def ingest_order_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write customers, products and the orders that pass the schema's rules."""
    return ingest.ingest_order_tables(_t(spark, root, "shop_customers"),
                                      _t(spark, root, "shop_products"),
                                      _t(spark, root, "shop_orders"),
                                      fresh_path(spark, "shop_tables"))


def ingest_plan_captures(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per capture with its plan text; orphan lines set aside."""
    return ingest.ingest_plan_captures(_t(spark, root, "plan_captures"),
                                       _t(spark, root, "plan_lines"),
                                       fresh_path(spark, "plan_captures"))


def current_statement_stats(spark: SparkSession, root: str) -> DataFrame:
    """Newest statement counters per (instance, queryid); counter resets are not corrected."""
    return current_state.merge_statement_stats(_t(spark, root, "statement_stats"),
                                               fresh_path(spark, "current_statement_stats"), AS_OF)


def current_table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Newest table counters per (instance, schema, table); names compare exactly."""
    return current_state.merge_table_stats(_t(spark, root, "table_stats"),
                                           fresh_path(spark, "current_table_stats"), AS_OF)


def current_index_stats(spark: SparkSession, root: str) -> DataFrame:
    """Newest index counters per (instance, schema, index); NULL block counts are kept."""
    return current_state.merge_index_stats(_t(spark, root, "index_stats"),
                                           fresh_path(spark, "current_index_stats"), AS_OF)


# Workload analytics over raw executions --------------------------------------

def hourly_statement_load(spark: SparkSession, root: str) -> DataFrame:
    """Executions, failures, total and longest time per instance and hour."""
    return workload.hourly_statement_load(_t(spark, root, "query_log"))


def failed_statement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed executions per instance and exact error text, with first and last time."""
    return workload.failed_statement_summary(_t(spark, root, "query_log"))


def user_workload_share(spark: SparkSession, root: str) -> DataFrame:
    """Each user's executions and share of its instance's execution time."""
    return workload.user_workload_share(_t(spark, root, "query_log"))


def latency_regression(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints whose last week's mean time is at least ratio x the week before."""
    return workload.latency_regression(_t(spark, root, "query_log"), as_of=AS_OF)


def late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per instance and day, how many executions were logged late and the worst delay."""
    return workload.late_arrival_summary(_t(spark, root, "query_log"))


def latency_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Executions more than z standard deviations slower than their fingerprint's mean."""
    return workload.latency_outliers(_fingerprinted_log(spark, root))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p95 and p99 of exec_us per instance and fingerprint."""
    return workload.approx_latency_quantiles(_fingerprinted_log(spark, root))


def approx_distinct_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct fingerprints and users per instance (HyperLogLog sketches)."""
    return workload.approx_distinct_fingerprints(_fingerprinted_log(spark, root))


def heavy_hitter_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide fingerprints making up at least share of all executions."""
    return workload.heavy_hitter_fingerprints(_fingerprinted_log(spark, root))


def sample_query_log(spark: SparkSession, root: str) -> DataFrame:
    """A uniform sample of executions, each kept with probability fraction."""
    return workload.sample_query_log(_t(spark, root, "query_log"), fraction=0.01, seed=42)


def workload_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of hourly executions and execution time per instance for the next week."""
    return workload.workload_forecast(_t(spark, root, "query_log"), as_of=AS_OF)


def statement_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Assign every fingerprint to one of k workload clusters (k-means)."""
    return clusters.statement_clusters(_fingerprinted_log(spark, root))


# Streaming -------------------------------------------------------------------

def streaming_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run the ten-minute statistics stream over the files at source; return the table."""
    work = fresh_path(spark, "window_stats")
    return telemetry.streaming_window_stats(spark, _stream_source(root, "query_log"), f"{work}/table",
                                            f"{work}/checkpoint", base_path=root)


def streaming_slow_statement_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run the slow-statement alert stream; return the alerts that are active."""
    work = fresh_path(spark, "slow_statement_alerts")
    return telemetry.streaming_slow_statement_alerts(spark, _stream_source(root, "query_log"),
                                                     f"{work}/table", f"{work}/checkpoint",
                                                     base_path=root)


def streaming_current_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Keep current per-table counters up to date as table snapshots stream in."""
    work = fresh_path(spark, "current_telemetry")
    return telemetry.streaming_current_telemetry(spark, _stream_source(root, "table_stats"),
                                                 f"{work}/table", f"{work}/checkpoint",
                                                 base_path=root)


# Counter history -------------------------------------------------------------

def statement_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Statements whose mean time per call doubled between the two newest counter intervals."""
    return trends.statement_regressions(_t(spark, root, "statement_stats"), as_of=AS_OF)


def vacuum_overdue_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bloated tables of the newest snapshot whose latest vacuum is old or missing."""
    return trends.vacuum_overdue_tables(_t(spark, root, "table_stats"), as_of=AS_OF)


def cache_hit_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per instance and snapshot, the cache hit percentage of the work since the previous one."""
    return trends.cache_hit_trend(_t(spark, root, "table_stats"), _t(spark, root, "index_stats"),
                                  as_of=AS_OF)


# Tuning and incidents ----------------------------------------------------------

def explain_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Slow reading statements without a captured plan, each with an execution to analyse."""
    return tuning.explain_worklist(_fingerprinted_log(spark, root), _t(spark, root, "plan_captures"))


def slow_statement_causes(spark: SparkSession, root: str) -> DataFrame:
    """Each slow statement with its time elsewhere, its cache use and the troubled tables it reads."""
    return tuning.slow_statement_causes(_fingerprinted_log(spark, root), _t(spark, root, "table_catalog"),
                                        _t(spark, root, "table_stats"), AS_OF)


def load_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Series of unusually busy hours per instance and the statement behind most of the load."""
    return incidents.load_incidents(_fingerprinted_log(spark, root))


def monitoring_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Servers whose telemetry is missing or older than three weeks, per telemetry table."""
    return incidents.monitoring_gaps(_t(spark, root, "db_instances"),
                                     {name: _t(spark, root, name) for name in incidents.SOURCE_TIMES}, AS_OF)


def cache_sizing(spark: SparkSession, root: str) -> DataFrame:
    """Whether each server's shared buffers can hold the tables it uses most."""
    return cache.cache_sizing(_t(spark, root, "db_instances"), _t(spark, root, "table_stats"), _t(spark, root, "index_stats"), AS_OF)


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """One account per shopper, written with all orders moved to it."""
    return customers.merge_duplicate_customers(_t(spark, root, "shop_customers"), _t(spark, root, "shop_orders"),
                                               fresh_path(spark, "merged_customers"))

"""Column expressions and DataFrame helpers shared by the operators.

All of them are built from Spark's own functions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.session import fresh_path

# Units of the readable size, with the shift that selects each one: a value of b
# bytes is shown in the first unit whose (b >> (k - 1)) is below 20479.
SIZE_UNITS = [("kB", 10), ("MB", 20), ("GB", 30), ("TB", 40)]
SIZE_LAST_UNIT = ("PB", 50)

# Literals masked by the statement fingerprint: single-quoted strings (a doubled
# quote stays inside the string) and standalone numbers with an optional fraction.
QUOTED_STRING = r"'[^']*+(?:''[^']*+)*+'"
STANDALONE_NUMBER = r"(?<![\w$])\d+(?:\.\d+)?(?![\w$])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any time zone.

    ``F.lit(datetime)`` would build a zoned timestamp through the Python and
    session time zones; going through text keeps the wall-clock value exact.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


EPOCH = dt.datetime(1970, 1, 1)


def hour_start(c: Column | str) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, computed from its own fields."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def ntz_to_instant(c: Column | str) -> Column:
    """The zoned timestamp of a UTC wall-clock ``timestamp_ntz`` (event-time columns
    must be zoned), without consulting the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz_lit(EPOCH), _col(c)))


def instant_to_ntz(c: Column | str) -> Column:
    """The UTC wall-clock ``timestamp_ntz`` of a zoned timestamp, zone-independently."""
    secs = (F.unix_micros(_col(c)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return ntz_lit(EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def readable_size(b: Column | str) -> Column:
    """Human-readable byte count: '{b} bytes' below 10240, else kB, MB, GB, TB or PB.

    The shown number is (h + 1) div 2 with h = b >> (k - 1), i.e. b / 2^k rounded
    half up, and the unit is the first whose h stays below 20479.
    """
    b = _col(b)

    def shown(k: int) -> Column:
        h = F.shiftright(b, k - 1)
        return F.floor((h + 1) / 2).cast("long").cast("string")

    ladder = F.when(b < 10240, F.concat(b.cast("string"), F.lit(" bytes")))
    for unit, k in SIZE_UNITS:
        ladder = ladder.when(F.shiftright(b, k - 1) < 20479,
                             F.concat(shown(k), F.lit(" " + unit)))
    unit, k = SIZE_LAST_UNIT
    return ladder.otherwise(F.concat(shown(k), F.lit(" " + unit)))


def _idiv(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative decimals or integers."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def div_half_up(num: Column | str, den: Column | str, places: int,
                num_scale: int = 0) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exactly.

    ``num`` may be a decimal with ``num_scale`` fractional digits; ``den`` is an
    integer. The result is a decimal with ``places`` digits after the point, or
    NULL when ``den`` is 0 or either side is NULL. No floating point is involved,
    so ties such as 1000.005 round the same way on every engine.
    """
    num, den = _col(num), _col(den)
    n = (num * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    d = (den.cast("decimal(38,0)") * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    factor = F.lit(2 * 10 ** places).cast("decimal(38,0)")
    q = _idiv(F.abs(n) * factor + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed.cast(f"decimal(38,{places})") / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(d != 0, value)


def mean_at_least(total: Column | str, count: Column | str, threshold: float,
                  total_scale: int = 0) -> Column:
    """Exact test total / count >= threshold for a decimal total and integer count.

    Both sides are scaled to integers before comparing, so no decimal widening
    can round the total (a mean of 99.996 is below 100).
    """
    thr = Decimal(repr(float(threshold)))
    s = max(0, -thr.as_tuple().exponent)
    thr_units = int(thr * 10 ** s) * 10 ** total_scale
    lhs = (_col(total) * F.lit(10 ** total_scale)).cast("decimal(24,0)") * F.lit(10 ** s)
    rhs = _col(count).cast("decimal(20,0)") * F.lit(thr_units).cast("decimal(18,0)")
    return lhs.cast("decimal(38,0)") >= rhs.cast("decimal(38,0)")


def pct_half_up(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 x part / whole rounded half up, NULL when whole is 0."""
    return div_half_up(_col(part).cast("decimal(38,0)") * 100, whole, places)


def as_decimal_text(c: Column | str) -> Column:
    """Plain decimal text, e.g. 1234.50 (never scientific notation)."""
    return _col(c).cast("string")


def timestamp_text(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' plus '.fraction' without trailing zeros when non-zero."""
    return _col(c).cast("string")


def fingerprint(query: Column | str) -> Column:
    """Statement fingerprint: literals masked with '?', white space collapsed.

    Quoted strings are masked before numbers, so digits inside a string never
    survive; a number glued to a name (t_12) is part of the name and kept.
    The result is declared non-NULL (statement text always is), so joins on a
    fingerprint do not make Catalyst add an IS NOT NULL filter that would run
    the regular expressions a second time.
    """
    masked = F.regexp_replace(_col(query), QUOTED_STRING, "?")
    masked = F.regexp_replace(masked, STANDALONE_NUMBER, "?")
    return F.coalesce(F.trim(F.regexp_replace(masked, r"\s+", " ")), F.lit(""))


def statement_fingerprint(df: DataFrame) -> Column:
    """The fingerprint of each execution: a stored ``fingerprint`` column if the
    table carries one (the clean execution table does), else computed from ``query``.
    """
    return F.col("fingerprint") if "fingerprint" in df.columns else fingerprint("query")


# What one task of a shuffle takes at most: some 100 MB of executions with their statements.
ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """Number of tasks that have at most ``ROWS_PER_TASK`` of ``rows`` each."""
    return -(-rows // ROWS_PER_TASK)


def dealt_by(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in one task, in as many tasks as its number of rows needs.

    If the session's number of shuffle partitions is enough, ``df`` is returned as it is
    and Spark deals the rows where it has to. ``rows`` saves counting them.
    """
    n = tasks_for(df.count() if rows is None else rows)
    return df.repartition(n, *keys) if n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def unique_executions(query_log: DataFrame, *keys: str) -> DataFrame:
    """Each execution once: repeated deliveries share ``exec_id`` and are identical rows.

    Because copies are identical, de-duplicating the whole projected row (which
    must include ``exec_id``) is the same as de-duplicating on ``exec_id``, and
    it plans as a hash aggregate with map-side de-duplication instead of a
    sort-based ``first()`` over the text columns. A long log is dealt by ``keys``
    (``exec_id`` by default), so a roll-up by the same keys needs no further shuffle.
    """
    if "exec_id" not in query_log.columns:
        raise ValueError("de-duplicating executions needs the exec_id column")
    return dealt_by(query_log, *(keys or ["exec_id"])).dropDuplicates()


# Largest side broadcast after counting it: a million rows of a few narrow
# columns (one per monitored instance) is a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    The side is counted with ``limit(max_rows + 1)`` (so an oversized side stops
    counting early) and recomputed by the join rather than cached, so nothing is
    left in executor memory; it is meant for small aggregates whose inputs are
    cheap to re-read column-wise. Beyond the bound it is returned unmarked and
    AQE plans the join from measured sizes, splitting skewed partitions if needed.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class _CurrentSnapshot:
    """Marker for inputs that already hold one snapshot per instance."""

    def __repr__(self) -> str:
        return "CURRENT_SNAPSHOT"


# Pass as ``as_of`` to an operator whose input was already reduced with
# ``latest_snapshot``, so the selection is not repeated.
CURRENT_SNAPSHOT = _CurrentSnapshot()


def latest_snapshot(df: DataFrame, as_of: dt.datetime | None,
                    keys: Sequence[str] = ("instance_id",),
                    ts: str = "snapshot_at", where: Column | None = None) -> DataFrame:
    """Rows of each instance's newest snapshot at or before ``as_of``, repeats once.

    The newest timestamp per instance comes from a partially aggregated
    ``groupBy`` (one row per instance, tiny after the map side), and the rows are
    kept by a semi join on (instance, timestamp) against that broadcast table, so
    the telemetry itself is never shuffled for the selection. That avoids a window
    partitioned by instance, which would put a hot instance's whole history in one
    task.
    ``where`` filters the returned rows after the newest snapshot has been chosen
    over all of the instance's rows.
    """
    if as_of is CURRENT_SNAPSHOT:
        return df if where is None else df.where(where)
    if as_of is not None:
        df = df.where(F.col(ts) <= ntz_lit(as_of))
    newest = broadcast_if_bounded(df.groupBy(*keys).agg(F.max(ts).alias(ts)))
    rows = df if where is None else df.where(where)
    return rows.join(newest, [*keys, ts], "left_semi").dropDuplicates()


def top_k(df: DataFrame, partition_by: Iterable[str], order_by: Sequence[Column],
          k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows within each partition by ``order_by``; keep ranks up to ``k``.

    Filtering directly on ``row_number`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task forwards at most k
    rows per group and a hot group cannot swamp the reducer.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "rank",
                      sort_result: bool = True) -> DataFrame:
    """Number all rows 1..n in ``order_by`` order without a single-partition window.

    The rows are range-partitioned, sorted and written once with their partition
    and position, since a second sort could cut the partitions elsewhere. Each
    partition's row count gives the offset of its first row (a table with one row
    per partition, so the join back is a broadcast of a bounded size), and a row's
    number is that offset plus its position inside the partition. ``order_by``
    should be a total order.
    """
    sorted_rows = df.orderBy(*order_by).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    path = fresh_path(df.sparkSession, "numbered")
    sorted_rows.write.parquet(path)
    ordered = df.sparkSession.read.schema(sorted_rows.schema).parquet(path)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    out = (numbered.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0))
                               + F.col("_pos") - F.col("_first") + 1)
           .drop("_part", "_pos", "_first", "_offset"))
    return out.orderBy(name) if sort_result else out

"""Mixing sources to target weights with hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.functions.exprs import broadcast_if_bounded, global_row_number
from dbvitals.llm.common import WORD, stored

# A document's place is a 36-bit hash, looked at in three levels of 12 bits.
LEVEL_BITS, LEVELS = 12, 3
PLACE_BITS = LEVEL_BITS * LEVELS


def _place(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - PLACE_BITS)


def weighted_sources(sized: DataFrame, weights: tuple[float, ...] | Mapping[str | None, float]) -> DataFrame:
    """(source, source_size, weight) of every source.

    A tuple's weights are taken in turn by the sources in order of code points, NULL
    last; a mapping names them, and sources that it leaves out weigh nothing.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        given = sized.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "named string, weight double")
        return stored(sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("named")), "left")
                      .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "sources")
    numbered = global_row_number(sizes, [F.col("source").asc_nulls_last()], "n", sort_result=False)
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("n") - 1, F.lit(len(weights))) + 1).cast("int"))
    return stored(numbered.select("source", "source_size", turn.alias("weight")), "sources")


def with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """``sources`` with each one's target: ``share`` of all sizes by weight, at most ``max_repeats`` times its size.

    What a source can't take goes to the others by weight until no target is above
    its limit. So all targets below their limits are one number times the weight.
    Each step sums over the sources and raises that number, until no more of them
    reach their limits; only sums come to the driver. Sources without size or weight
    get 0.
    """
    limit, takes = max_repeats * F.col("source_size"), (F.col("weight") > 0) & (F.col("source_size") > 0)
    level, at_limit = 0.0, None
    while True:
        full = takes & (F.col("weight") * level > limit)
        sums = sources.agg(F.sum("source_size").alias("all"), F.count_if(full).alias("n"), F.sum(F.when(full, limit)).alias("taken"),
                           F.sum(F.when(takes & ~full, F.col("weight"))).alias("open")).first()
        if not sums["open"] or sums["n"] == at_limit:
            break
        at_limit = sums["n"]
        level = (share * sums["all"] - (sums["taken"] or 0)) / sums["open"]
    return sources.withColumn("target", F.when(takes, F.least(limit.cast("double"), F.col("weight") * level)).otherwise(0.0))


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size in words, place) of every document, written once."""
    return stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _place(id_col, text_col).alias("place")), "sizes")


def thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source, source_size, target, copies, below): how each source reaches its target.

    Every document is taken ``copies`` times, and once more if its place is under
    ``below``. A histogram of sizes over the places' leading bits shows in which
    bucket the remaining budget ends; only documents of that bucket are looked at
    more closely in the next level. The last bucket is taken if that comes nearer.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(wanted.select("source", "source_size", "target", copies.cast("int").alias("copies"), F.lit(0).cast("long").alias("prefix"),
                                (F.col("target") - copies * F.col("source_size")).alias("budget")), "thresholds")
    own = Window.partitionBy("source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("place", PLACE_BITS - level * LEVEL_BITS)
        inside = (sized.select("source", "size", bucket.alias("bucket"))
                  .join(broadcast_if_bounded(plan.select(F.col("source").alias("s"), "prefix")), F.col("source").eqNullSafe(F.col("s")))
                  .where(F.shiftright("bucket", LEVEL_BITS) == F.col("prefix")))
        sums = inside.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
        reached = (sums.withColumn("upto", F.sum("size").over(own))
                   .join(broadcast_if_bounded(plan.select(F.col("source").alias("s"), "budget")), F.col("source").eqNullSafe(F.col("s")))
                   .where(F.col("upto") > F.col("budget")).groupBy("source")
                   .agg(F.min(F.struct("bucket", "upto", "size")).alias("at"))
                   .select(F.col("source").alias("s"), "at"))
        end = (F.col("prefix") + 1) * (1 << LEVEL_BITS)
        plan = stored(plan.join(reached, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "copies", F.coalesce("at.bucket", end).alias("prefix"),
            (F.col("budget") - F.coalesce(F.col("at.upto") - F.col("at.size"), F.lit(0))).alias("budget"),
            F.coalesce("at.size", F.lit(0)).alias("last")), "thresholds")
    return plan.select("source", "source_size", "target", "copies",
                       (F.col("prefix") + (2 * F.col("budget") > F.col("last")).cast("long")).alias("below"))


def _with_copies(rows: DataFrame, plan: DataFrame, source: Column, place: Column) -> DataFrame:
    plan = broadcast_if_bounded(plan.withColumnRenamed("source", "_source").withColumnRenamed("copies", "_base"))
    return (rows.join(plan, source.eqNullSafe(F.col("_source")))
            .withColumn("_copies", F.col("_base") + (place < F.col("below")).cast("int")))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] | Mapping[str | None, float] = (3, 1, 2), share: float = 1.5,
             max_repeats: int = 2, **columns: str) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the thresholds that mix them; see ``taken`` and ``mixed``."""
    sized = sized_documents(docs, **columns)
    return sized, thresholds(sized, with_targets(weighted_sources(sized, weights), share, max_repeats))


def taken(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes of it.

    A document is taken whole, from no time up to ``max_repeats`` times, by a hash
    of its id and text, so reruns agree. A NULL text has size 0; NULL is a source
    of its own.
    """
    sized, plan = mix_plan(docs, id_col=id_col, **options)
    return _with_copies(sized, plan, F.col("source"), F.col("place")).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken, columns unchanged."""
    _, plan = mix_plan(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(source_col).cast("string").alias("_own"),
                       _place(id_col, text_col).alias("_place"))
    return (_with_copies(rows, plan, F.col("_own"), F.col("_place"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select("_doc.*"))

"""Per-document text statistics from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _repeated(sorted_windows: Column) -> Column:
    """Ascending positions of the windows whose hash occurs again, from (hash, position) in order."""
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,at:int>")), sorted_windows)
    after = F.concat(F.slice(sorted_windows, 2, F.size(sorted_windows)),
                     F.array(F.lit(None).cast("struct<h:bigint,at:int>")))
    near = F.arrays_zip(sorted_windows.alias("own"), before.alias("before"), after.alias("after"))
    twice = F.filter(near, lambda x: (x["own"]["h"] == x["before"]["h"]) | (x["own"]["h"] == x["after"]["h"]))
    return F.array_sort(F.transform(twice, lambda x: x["own"]["at"]))


def _covered(starts: Column) -> Column:
    """How many words lie in three-word windows at the ascending ``starts``."""
    following = F.arrays_zip(starts.alias("at"), F.slice(starts, 2, F.size(starts)).alias("next"))
    return F.aggregate(following, F.lit(0).cast("long"),
                       lambda total, x: total + F.least(F.coalesce(x["next"] - x["at"], F.lit(3)), F.lit(3)))


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_stats`` of whole-text counts, all longs.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words inside three-word windows that occur more than once
    in the text; ``n_lines``: lines with a word; ``n_distinct_words``; ``n_upper``:
    upper-case letters. A NULL text counts as empty. Windows are compared by their 64-bit hashes within one text.

    Each step is a projection of its own: an array used more than once is then
    computed once, and no lambda refers to a column outside its own array. The
    struct comes out of a one-element ``explode``: filters on it can't move to the
    scan, where each use would count the whole text again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = lambda c: F.size(c).cast("long")
    split = docs.withColumns({
        "_words": words_of(F.col(text_col)),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "_upper": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long")})
    n = F.greatest(F.size("_words") - 2, F.lit(0))
    threes = F.arrays_zip(F.slice("_words", 1, n).alias("a"), F.slice("_words", 2, n).alias("b"),
                          F.slice("_words", 3, n).alias("c"))
    hashed = split.withColumn("_hashes", F.transform(threes, lambda x: F.xxhash64(x["a"], x["b"], x["c"])))
    placed = F.array_sort(F.transform(F.col("_hashes"), lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    sorted_windows = hashed.withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed))
    starts = sorted_windows.withColumn("_starts", F.when(F.col("_sorted").isNotNull(), _repeated(F.col("_sorted"))))
    return starts.withColumn("_stats", F.explode(F.array(F.struct(
        size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"),
        (size("_lines") - size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.coalesce(_covered(F.col("_starts")), F.lit(0)).alias("n_repeat_words"),
        size("_lines").alias("n_lines"),
        size(F.array_distinct("_words")).alias("n_distinct_words"),
        F.col("_upper").alias("n_upper"))))).drop(
            "_words", "_lines", "_symbols", "_upper", "_hashes", "_sorted", "_starts")

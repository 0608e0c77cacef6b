"""Quality filter: fixed base rules, then a decision list learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.llm.common import put_back, set_aside, stored
from dbvitals.llm.text_statistics import with_text_statistics


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(f"_stats.{part}"), F.col(f"_stats.{whole}")), F.lit(0.0)).cast("double")


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or else at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float
    cut: int

    def on_document(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def on_bins(self) -> Column:
        return F.col(self.feature) > self.cut if self.above else F.col(self.feature) <= self.cut


Rule = tuple[Condition, ...]


def features() -> dict[str, Column]:
    """The numbers that learned conditions compare, from the ``_stats`` column."""
    return {
        "words": F.col("_stats.n_words").cast("double"),
        "word_length": _ratio("word_chars", "n_words"),
        "symbols_per_word": _ratio("n_symbols", "n_words"),
        "repeated_lines": _ratio("n_dup_lines", "n_lines"),
        "repeated_words": _ratio("n_repeat_words", "n_words"),
        "distinct_words": _ratio("n_distinct_words", "n_words"),
        "words_per_line": _ratio("n_words", "n_lines"),
        "upper_case": _ratio("n_upper", "word_chars"),
    }


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below the feature."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(feature)))


def _labelled_bins(docs: DataFrame, labels: DataFrame, max_labels: int, n_cuts: int,
                   id_col: str, text_col: str) -> tuple[DataFrame, dict[str, list[float]]]:
    """Labelled documents with each feature as its number of lower cuts, and the cuts."""
    named = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull())
    share = max_labels / max(named.count(), max_labels)
    chosen = (named.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))
              .groupBy(id_col).agg((F.avg("quality") < 0.5).alias("bad")))
    measured = stored(
        with_text_statistics(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
        .select("bad", (F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(3)) > 0).alias("growing"),
                *(c.alias(name) for name, c in features().items())), "labelled")
    marks = [k / (n_cuts + 1) for k in range(1, n_cuts + 1)]
    found = measured.groupBy("bad").agg(*(F.percentile_approx(f, marks, 1000).alias(f) for f in features())).collect()
    cuts = {f: sorted({v for row in found for v in row[f]}) for f in features()}
    return stored(measured.select("bad", "growing", *(_bin(f, cuts[f]).alias(f) for f in cuts)), "binned"), cuts


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition of the highest information gain until no good document is covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        counts = (rows.where(_all([c.on_bins() for c in rule]))
                  .select("bad", F.explode(F.array(*(F.struct(F.lit(f).alias("f"), F.col(f).alias("bin"))
                                                     for f in cuts))).alias("x"))
                  .groupBy("x.f", "x.bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
                  .collect())
        bad = sum(r["bad"] for r in counts if r["f"] == "words")
        good = sum(r["good"] for r in counts if r["f"] == "words")
        if not bad or not good:
            break
        best, chosen = 0.0, None
        for f, edges in cuts.items():
            own = [r for r in counts if r["f"] == f]
            for k, threshold in enumerate(edges):
                p = sum(r["bad"] for r in own if r["bin"] > k)
                n = sum(r["good"] for r in own if r["bin"] > k)
                for above, p1, n1 in ((True, p, n), (False, bad - p, good - n)):
                    gain = p1 * (log2(p1 / (p1 + n1)) - log2(bad / (bad + good))) if p1 else 0.0
                    if gain > best + 1e-9:
                        best, chosen = gain, Condition(f, above, threshold, k)
        if chosen is None:
            break
        rule += (chosen,)
    return rule


def _prune(rows: DataFrame, rule: Rule, min_precision: float) -> Rule:
    """The leading conditions that do best on held-out rows; none if they aren't precise enough."""
    heads = [rule[:k] for k in range(1, len(rule) + 1)]
    if not heads:
        return ()
    row = rows.agg(*(F.count_if(_all([c.on_bins() for c in head]) & (F.col("bad") == bad))
                     for head in heads for bad in (True, False))).first()
    scored = [((row[2 * k] - row[2 * k + 1]) / max(1, row[2 * k] + row[2 * k + 1]), row[2 * k], -k)
              for k in range(len(heads))]
    value, hits, k = max(scored)
    return heads[-k] if hits and (value + 1) / 2 >= min_precision else ()


def learn_rules(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, n_cuts: int = 20,
                max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.97,
                id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Rules that reject documents like those labelled ``quality`` 0, in order.

    Sequential covering: a rule grows on two thirds of the labelled rows, loses the
    conditions that don't help on the other third, and takes what it covers out of
    both; learning ends with the first rule of too low held-out precision. Labels
    of one document are averaged; NULL ids and labels are left out. A hash of the
    id takes about ``max_labels`` labelled documents where there are more. Without
    labels of both kinds there are no rules.
    """
    rows, cuts = _labelled_bins(docs, labels, max_labels, n_cuts, id_col, text_col)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _prune(rows.where("not growing"), _grow(rows.where("growing"), cuts, max_conditions), min_precision)
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(~_all([c.on_bins() for c in rule]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false at the first rule that holds."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        out = out.when(_all([c.on_document() for c in rule]), False)
    return out.otherwise(True)


def judged(docs: DataFrame, rules: list[Rule], min_words: int = 50, max_repeated: int = 50,
           text_col: str = "text") -> DataFrame:
    """``docs`` with ``_stats``, ``_base_failed`` and ``_kept``; every row is judged by its whole text.

    The base rules reject texts of under ``min_words`` words (empty and NULL ones
    too) and those with over ``max_repeated`` percent of words in repeated windows.
    """
    n = F.col("_stats.n_words")
    failed = (n < min_words) | (100 * F.col("_stats.n_repeat_words") > max_repeated * n)
    return (with_text_statistics(docs, text_col).withColumn("_base_failed", failed)
            .withColumn("_kept", ~F.col("_base_failed") & verdict(rules)))


def kept(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that both the base rules and ``rules`` keep (see ``judged``), with all columns as they are."""
    return put_back(judged(set_aside(docs, text_col), rules).where("_kept"), docs.columns, text_col)

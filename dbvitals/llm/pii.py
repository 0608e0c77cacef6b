"""Personal data in texts: fixed patterns, and identifiers found by the contexts those occur in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.exprs import broadcast_if_bounded
from dbvitals.llm.common import put_back, set_aside, stored

KINDS = ("email", "ip", "card", "phone")
# Each pattern may start only where a run of its first characters starts or the match
# before it ended, and doesn't give back what it took, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A byte that an address part can hold: four of them, at most 255 each.
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}"
# In texts, each character of a known identifier; in contexts, an earlier identifier and the
# start of the text. No character has these code points.
IDENTIFIER, START = "\uffff", "\ufffe"
# A word of digits and number punctuation, and one of those with seven digits or more.
NUMBER = r"[+().,/-]*+[0-9][+().,/0-9-]*+(?![^\x20\x09-\x0D])"
LONG_NUMBER = r"(?:[+().,/-]*+[0-9]){7,}+[+().,/-]*+(?![^\x20\x09-\x0D])"
# What could be an identifier: a word with an at sign inside, or a number. Its digit groups may
# have single spaces between them, but two long numbers, or what a comma, a full stop or a plus
# sign parts, are not one.
CANDIDATE = (r"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D@\uFFFF]++@[^\x20\x09-\x0D\uFFFF]++(?!\uFFFF)"
             rf"|{LONG_NUMBER}(?=\x20{LONG_NUMBER})"
             rf"|{NUMBER}(?:(?<![.,])\x20(?:[/-]\x20)?(?!\+){NUMBER})*+)")
# The last two words before an identifier, or the last 40 characters of longer ones.
CONTEXT = r"((?:[^\x20]{1,40}\x20)?[^\x20]{1,40})\x20?$"
CHUNK = 1024


def _running_totals(column: str) -> Column:
    """Cumulative sums of an array column, in chunks so that long arrays stay cheap."""
    numbers, none = F.col(column), F.array().cast("array<bigint>")
    last = lambda xs: F.coalesce(F.try_element_at(xs, F.lit(-1)), F.lit(0).cast("bigint"))
    summed = lambda xs: F.aggregate(xs, none, lambda acc, x: F.array_append(acc, last(acc) + x))
    starts = F.filter(F.sequence(F.lit(0), F.size(numbers), F.lit(CHUNK)), lambda a: a < F.size(numbers))
    chunks = F.transform(starts, lambda a: summed(F.slice(numbers, a + 1, F.lit(CHUNK))))
    joined = F.aggregate(chunks, F.struct(F.lit(0).cast("bigint").alias("total"),
                                          F.array().cast("array<array<bigint>>").alias("parts")),
                         lambda acc, c: F.struct((acc["total"] + last(c)).alias("total"),
                                                 F.array_append(acc["parts"], F.transform(c, lambda v: v + acc["total"]))
                                                 .alias("parts")))
    return F.flatten(joined["parts"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _with_matches(df: DataFrame, name: str, pattern: str, first_look: str, text: Column) -> DataFrame:
    """``df`` with ``name``: each match of ``pattern`` as start, end (code points) and value.

    Splitting at the pattern gives the texts between the matches; running totals of
    all lengths are then the positions.
    """
    seen = F.when(text.rlike(first_look), text)
    none = F.array().cast("array<string>")
    found = df.withColumns({"_value": F.coalesce(F.regexp_extract_all(seen, F.lit(pattern), F.lit(0)), none),
                            "_between": F.coalesce(F.split(seen, pattern), none)})
    found = found.withColumn("_lengths", F.transform(
        F.arrays_zip("_value", "_between"),
        lambda x: (F.coalesce(F.length(x["_value"]), F.lit(0)) + F.length(x["_between"])).cast("bigint")))
    found = found.withColumn("_ends", _running_totals("_lengths"))
    spans = F.transform(
        F.arrays_zip("_value", F.slice("_ends", 1, F.size("_value")).alias("end")),
        lambda x: F.struct((x["end"] - F.length(x["_value"])).alias("start"), x["end"].alias("end"),
                           x["_value"].alias("value")))
    return found.withColumn(name, spans).drop("_value", "_between", "_lengths", "_ends")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chunks(items: Column) -> Column:
    """The items in about as many chunks as each has items, so that no step copies or searches all of them."""
    def cut(x: Column) -> Column:
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(x))).cast("int"))
        starts = F.filter(F.sequence(F.lit(0), F.size(x), size), lambda a: a < F.size(x))
        return F.transform(starts, lambda a: F.slice(x, a + 1, size))

    return _let(items, cut)


def _states(items: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The state after each item, where ``step`` makes it from the one before and the item."""
    def begin(last: Column, of: str) -> Column:
        return F.struct(last.cast(kind).alias("last"), F.array().cast(f"array<{of}>").alias("all"))

    def one(acc: Column, x: Column) -> Column:
        return _let(step(acc["last"], x).cast(kind), lambda s: F.struct(s.alias("last"), F.array_append(acc["all"], s).alias("all")))

    def chunk(acc: Column, own: Column) -> Column:
        return _let(F.aggregate(own, begin(acc["last"], kind), one),
                    lambda r: F.struct(r["last"].alias("last"), F.array_append(acc["all"], r["all"]).alias("all")))

    return F.flatten(F.aggregate(_chunks(items), begin(start, f"array<{kind}>"), chunk)["all"])


def _reached(spans: Column) -> Column:
    """``spans``, in the order of their starts, each with ``at``: how far those before it reach."""
    def add(x: Column) -> Column:
        ends = _states(x, F.lit(0), lambda last, s: F.greatest(last, s["end"]), "bigint")
        return F.zip_with(x, F.concat(F.array(F.lit(0).cast("bigint")), F.slice(ends, 1, F.greatest(F.size(ends) - 1, F.lit(0)))),
                          lambda s, at: F.struct(s.alias("span"), at.alias("at")))

    return F.when(F.size(spans) > 0, _let(spans, add)).otherwise(F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(0).cast("bigint").alias("at"))))


def _between(text: Column, reached: Column) -> Column:
    """The text between each span and what those before it reach.

    Long texts are cut in two steps, as a substring is looked for from the start.
    """
    def section(own: Column) -> Column:
        last = F.element_at(own, -1)
        length = F.greatest(last["at"], last["span"]["start"]) - own[0]["at"]
        return F.struct(own.alias("own"), F.substring(text, (own[0]["at"] + 1).cast("int"), length.cast("int")).alias("text"))

    return F.flatten(F.transform(F.transform(_chunks(reached), section), lambda c: F.transform(
        c["own"], lambda x: F.substring(c["text"], (x["at"] - c["own"][0]["at"] + 1).cast("int"), (x["span"]["start"] - x["at"]).cast("int")))))


def _rewritten(text: Column, reached: Column, written: Callable[[Column], Column]) -> Column:
    """The text with ``written(x)`` in the place of each reached span."""
    def join(r: Column) -> Column:
        last = F.element_at(r, -1)
        rest = F.substring(text, (F.greatest(last["at"], last["span"]["end"]) + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(F.zip_with(_between(text, r), r, lambda clear, x: F.concat(clear, written(x))), ""), rest)

    return _let(reached, lambda r: F.when(F.size(r) > 0, join(r)).otherwise(text))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with ``IDENTIFIER`` for each character of ``spans``, which are in the order of their starts."""
    return _rewritten(text, _reached(spans), lambda x: F.repeat(
        F.lit(IDENTIFIER), (x["span"]["end"] - F.greatest(x["at"], x["span"]["start"])).cast("int")))


def _contexts(text: Column, spans: Column) -> Column:
    """The context of each of ``spans``, which are in the order of their starts.

    It is taken from all of the text before, where ``IDENTIFIER`` stands for each
    earlier span and ``START`` for the text's start, so none is empty. A span that
    overlaps an earlier one has the context of that.
    """
    def step(last: Column, x: Column) -> Column:
        before = F.concat(F.coalesce(F.concat(last, F.lit(IDENTIFIER)), F.lit(START + " ")), x["clear"])
        return F.when(x["inside"], last).otherwise(F.substring(F.regexp_replace(before, r"[\x20\x09-\x0D]+", " "), -82, 82))

    def tails(r: Column) -> Column:
        pieces = F.zip_with(_between(text, r), r, lambda clear, x: F.struct(
            clear.alias("clear"), (x["span"]["start"] < x["at"]).alias("inside")))
        return _states(pieces, F.lit(None), step, "string")

    return F.transform(_let(_reached(spans), tails), lambda tail: F.lower(F.regexp_extract(tail, CONTEXT, 1)))


def _judged_contexts(edges: DataFrame, rounds: int, min_confidence: float, min_seeds: int) -> DataFrame:
    """Contexts (context, shape, kind, confidence) of ``edges`` in which nearly all values are identifiers of one kind.

    Values and contexts form a graph: a context is as sure as the mean of its
    values, where one value counts as unsure; an unknown value is as sure as its
    best context. Known values keep their full weight in every round.
    """
    sure = edges.select("*", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0).alias("weight"))
    for turn in range(rounds):
        contexts = sure.groupBy("context", "shape").agg(
            (F.sum("weight") / (F.count("*") + 1)).alias("confidence"), F.count("kind").alias("seeds"),
            F.mode("kind", True).alias("kind"))
        if turn == rounds - 1:
            break
        best = (edges.where(F.col("kind").isNull()).join(contexts.where(F.col("seeds") >= min_seeds).drop("kind"), ["context", "shape"])
                .groupBy("value").agg(F.max("confidence").alias("best")))
        sure = stored(edges.join(best, "value", "left").select(
            edges["*"], F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("weight")), "weights")
    return contexts.where((F.col("confidence") >= min_confidence) & (F.col("seeds") >= min_seeds)).drop("seeds")


def _confident_contexts(uses: DataFrame, rounds: int, min_confidence: float, min_seeds: int) -> DataFrame:
    """Contexts (context, shape, kind) that mark identifiers.

    ``uses`` holds (context, shape, value, kind), with a NULL kind for unknown
    values. Values found in confident contexts (see ``_judged_contexts``) become
    known, with the kind of the surest, and all contexts are judged again, until no
    new one is confident. Known values only increase, so that ends.
    """
    edges = stored(uses.groupBy("context", "shape", "value").agg(F.max("kind").alias("kind")), "contexts")
    before = 0
    while True:
        contexts = stored(_judged_contexts(edges, rounds, min_confidence, min_seeds), "patterns")
        confident = contexts.count()
        if confident == before:
            return contexts.drop("confidence")
        before = confident
        found = (edges.where(F.col("kind").isNull()).drop("kind").join(broadcast_if_bounded(contexts), ["context", "shape"])
                 .groupBy("value").agg(F.max(F.struct("confidence", "kind"))["kind"].alias("found")))
        edges = stored(edges.join(found, "value", "left").select(
            "context", "shape", "value", F.coalesce("kind", "found").alias("kind")), "contexts")


def _shape(value: Column) -> Column:
    return F.when(value.contains("@"), "address").otherwise("number")


def with_personal_data(docs: DataFrame, rounds: int = 3, min_confidence: float = 0.8, min_seeds: int = 5,
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``_base`` and ``_spans``: arrays of (kind, start, end) in code points.

    ``_base`` holds e-mail addresses, IP addresses, card numbers and phone numbers by
    fixed patterns, in the order of ``KINDS`` and then of their starts. They are the
    seeds for the rest: the two words before a seed form its context, where an earlier
    identifier and the start of the text count as words (see ``_contexts``); contexts that
    hold at least ``min_seeds`` different seeds and are surer than ``min_confidence``
    (see ``_confident_contexts``) mark further words there that look like an address
    or a number but match no pattern. What they mark are seeds for further contexts.
    ``_spans`` has both. A NULL or empty text has
    none; repeated rows are treated alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs
    for kind in KINDS:
        look = {"email": "@", "phone": r"\+[0-9]"}.get(kind, r"[0-9][.\x20-]?[0-9]")
        found = _with_matches(found, f"_{kind}", PATTERNS[kind], look, text)
        found = found.withColumn(f"_{kind}", F.filter(f"_{kind}", _checker(kind)))
    found = found.withColumn("_known", F.concat(*(F.transform(f"_{kind}", _labeller(kind)) for kind in KINDS)))
    found = found.withColumn("_rest", _without(text, F.array_sort("_known")))
    found = _with_matches(found, "_other", CANDIDATE, r"@|[0-9]", F.col("_rest"))
    found = found.withColumn("_other", F.filter("_other", lambda x: x["value"].contains("@") | (F.length(_digits(x["value"])) >= 7)))
    found = found.withColumn("_all", F.array_sort(F.concat("_known", F.transform("_other", _labeller(None)))))
    found = stored(found.withColumn("_contexts", _contexts(text, F.col("_all"))).drop("_rest", "_other", *(f"_{kind}" for kind in KINDS))
                   .withColumn("_row", F.monotonically_increasing_id()), "personal")

    uses = found.select("_row", F.explode(F.arrays_zip("_all", "_contexts")).alias("x")).select(
        "_row", "x._all.*", F.col("x._contexts").alias("context"), _shape(F.col("x._all.value")).alias("shape"))
    unknown = uses.where(F.col("kind").isNull()).drop("kind")
    contexts = _confident_contexts(uses, rounds, min_confidence, min_seeds)
    more = (unknown.join(broadcast_if_bounded(contexts), ["context", "shape"])
            .groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("_more")))
    base = F.transform("_known", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    ordered = F.flatten(F.array(*(F.array_sort(F.filter(F.concat("_base", F.coalesce("_more", F.expr("slice(_base, 1, 0)"))),
                                                        of_kind(kind))) for kind in KINDS)))
    return (found.withColumn("_base", base).join(more, "_row", "left").withColumn("_spans", ordered)
            .select(*docs.columns, "_base", "_spans"))


def _checker(kind: str):
    return lambda x: _valid(kind, x["value"])


def _labeller(kind: str | None):
    return lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                              F.lit(kind).cast("string").alias("kind"), x["value"].alias("value"))


def of_kind(kind: str):
    return lambda x: x["kind"] == kind


def span_text(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(text_col: str = "text", spans: str = "_spans") -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans merge into the first."""
    in_order = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return _rewritten(F.col(text_col), _reached(in_order), lambda x: F.when(x["span"]["start"] < x["at"], "").otherwise(
        F.concat(F.lit("["), F.upper(x["span"]["kind"]), F.lit("]"))))


def masked(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with personal data replaced by its kind, and its length counted anew where it has such a column.

    All rows and other columns stay as they are, whatever their names; a NULL text
    stays NULL.
    """
    found = with_personal_data(set_aside(docs, text_col)).withColumn("text", redacted())
    lengths = {length_col: F.length("text").cast(docs.schema[length_col].dataType)} if length_col in docs.columns else {}
    return put_back(found, docs.columns, text_col, **lengths)

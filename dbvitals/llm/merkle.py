"""Merkle manifest of a dataset: one root digest, and a proof for every document."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.functions.exprs import broadcast_if_bounded, global_row_number
from dbvitals.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A bitmap covers 2**12 ids, and a slot array holds 2**12 neighbours, so one task climbs 12 levels at once.
PAGE_BITS = LEVELS = 12
# The page of rows without an id, before all others.
NO_PAGE = -(1 << 53)
STEP = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 (lowercase hex) of the values, each as its byte count, ``:`` and its text, or ``-`` if NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its ``path`` lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of the sibling digests on a path, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _running_totals(rows: DataFrame, order: Sequence[str], **amounts: str) -> DataFrame:
    """``rows`` with each amount's sum over all earlier rows, sorted and summed in parallel."""
    placed = stored(rows.orderBy(*order).select("*", F.spark_partition_id().alias("part"),
                                                F.monotonically_increasing_id().alias("at")), "ordered")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window and the broadcast stay small.
    sums = placed.groupBy("part").agg(*(F.sum(a).alias(n) for n, a in amounts.items())).select(
        "part", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_parts") for n in amounts))
    return placed.join(F.broadcast(sums), "part").select(
        *rows.columns, *((F.col(f"{n}_parts") + F.coalesce(F.sum(a).over(inside), F.lit(0))).alias(n)
                         for n, a in amounts.items()))


def _rank_in_page(bits: Column, place: Column) -> Column:
    """How many ids of the page's bitmap lie below ``place``."""
    whole = F.shiftright(place, 3)
    byte = F.conv(F.hex(F.substring(bits, whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.element_at(F.array(*(F.lit((1 << k) - 1) for k in range(8))), place.bitwiseAND(F.lit(7)) + 1)
    return F.bitmap_count(F.substring(bits, F.lit(1), whole)) + F.bit_count(byte.bitwiseAND(below))


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with their tree's size ``n`` and their place ``idx`` in it, and the trees in order.

    Each page of ids has a bitmap and the number of leaves before it, so a rank is
    a lookup and the leaves are not sorted. Only pages in which an id repeats, and
    rows without an id, are put in order by id and digest.
    """
    place = F.col("id").bitwiseAND(F.lit((1 << PAGE_BITS) - 1)).cast("int")
    page = F.coalesce(F.shiftright("id", PAGE_BITS), F.lit(NO_PAGE))
    leaves = leaves.withColumn("page", page)
    pages = leaves.groupBy("tree", "page").agg(
        F.substring(F.bitmap_construct_agg(F.coalesce(place, F.lit(0)).cast("long")), 1, 1 << PAGE_BITS - 3).alias("bits"),
        F.count("*").alias("size"))
    mixed = (F.col("page") == NO_PAGE) | (F.bitmap_count("bits") < F.col("size"))
    pages = _running_totals(pages.withColumn("mixed", F.when(mixed, F.col("size")).otherwise(0)),
                            ["tree", "page"], before="size", mixed_before="mixed")
    trees = pages.groupBy("tree").agg(F.sum("size").alias("n"), F.min("before").alias("start"))
    trees = stored(_running_totals(trees.withColumn("one", F.lit(1)), ["tree"], idx="one").drop("one"), "trees")
    pages = stored(pages.join(broadcast_if_bounded(trees.select("tree", "n", "start")), "tree").withColumn(
        "before", F.col("before") - F.col("start")).drop("start", "size"), "pages")
    found = leaves.join(pages, ["tree", "page"])
    columns = [*leaves.drop("page").columns, "n"]
    plain = found.where("mixed = 0").select(*columns, (F.col("before") + _rank_in_page(F.col("bits"), place)).alias("idx"))
    if pages.where("mixed > 0").isEmpty():
        return plain, trees
    ordered = global_row_number(found.where("mixed > 0").drop("bits"), [F.col(c) for c in ("tree", "page", "id", "node")],
                                "number", sort_result=False)
    return plain.unionByName(ordered.select(
        *columns, (F.col("before") + F.col("number") - 1 - F.col("mixed_before")).alias("idx"))), trees


def _slots(nodes: DataFrame, *payload: str) -> DataFrame:
    """One row for each run of neighbours: (tree, block, up, climb, nodes).

    ``up`` levels are left to the tree's root; the run itself covers ``climb`` of them.
    """
    return stored(nodes.groupBy("tree", "up", F.shiftright("idx", LEVELS).alias("block")).agg(F.collect_list(F.struct(
        F.col("idx").bitwiseAND(F.lit((1 << LEVELS) - 1)).cast("int").alias("slot"), "node",
        F.struct(*payload).alias("row"))).alias("nodes")).withColumn("climb", F.least("up", F.lit(LEVELS))), "slots")


def _climb(cell: pa.ListScalar, climb: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The slots of a run's nodes, and all nodes of each level above them."""
    rows = cell.values
    slots, level = rows.field("slot").to_numpy(), np.zeros(len(rows), "S64")
    level[slots] = rows.field("node").cast(pa.binary()).to_numpy(zero_copy_only=False)
    levels = [level]
    for _ in range(climb):
        raw = levels[-1].tobytes()
        levels.append(np.array([sha256(raw[i:i + 128]).hexdigest() for i in range(0, len(raw), 128)], "S64"))
    return slots, levels


def _roots(blocks: DataFrame) -> DataFrame:
    """The node that each run of neighbours becomes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_climb(cell, climb)[1][-1][0].decode() for climb, cell in zip(batch["climb"].to_pylist(), batch["nodes"])]
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], batch["up"], pa.array(tops, pa.string())],
                                             ["tree", "idx", "up", "node"])

    return blocks.mapInArrow(run, "tree string, idx long, up int, node string").withColumn(
        "up", F.greatest(F.col("up") - LEVELS, F.lit(0)))


def _digests(table: np.ndarray) -> pa.Array:
    """A string array of 64-character digests, or empty strings."""
    flat = table.reshape(-1)
    full = flat != b""
    ends = np.append(0, np.cumsum(full) * 64).astype(np.int32)
    return pa.StringArray.from_buffers(len(flat), pa.py_buffer(ends), pa.py_buffer(flat[full].tobytes()))


def _steps(slots: np.ndarray, levels: list[np.ndarray], above: np.ndarray) -> pa.Array:
    """Each node's path: its siblings in this run, then those of the run itself."""
    table = np.zeros((2, len(slots), len(levels) - 1 + above.shape[1]), "S64")
    for k, level in enumerate(levels[:-1]):
        own = slots >> k
        other = level[np.minimum(own ^ 1, len(level) - 1)]
        table[0, :, k] = np.where(own & 1 == 1, other, b"")
        table[1, :, k] = np.where((own & 1 == 0) & (own + 1 < len(level)), other, b"")
    table[:, :, len(levels) - 1:] = above[:, None]
    ends = np.arange(len(slots) + 1, dtype=np.int32) * table.shape[2]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([_digests(table[0]), _digests(table[1])], ["before", "after"]))


def _paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Each node's row with its path to the root; ``above`` has the path of each run."""
    row = blocks.schema["nodes"].dataType.elementType["row"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, climb, path, top in zip(batch["nodes"], batch["climb"].to_pylist(), batch["path"].to_pylist(), batch["top"]):
                slots, levels = _climb(cell, climb)
                over = np.array([[s[k] for s in path] for k in ("before", "after")], "S64").reshape(2, -1)
                yield pa.RecordBatch.from_arrays(
                    [cell.values.field("row"), pa.array([top.as_py()] * len(slots), top.type), _steps(slots, levels, over)],
                    ["row", "top", "path"])

    joined = blocks.join(above, ["tree", "block"]).select("nodes", "climb", "path", "top")
    return joined.mapInArrow(run, f"row {row.simpleString()}, top struct<subroot: string, root: string>, path {STEP}")


def _tower(nodes: DataFrame, up: int, *payload: str) -> tuple[list[DataFrame], DataFrame]:
    """Slot arrays of all levels of trees that are at most ``up`` levels high, and their roots."""
    floors = [_slots(nodes, *payload)]
    for _ in range(LEVELS, up, LEVELS):
        floors.append(_slots(_roots(floors[-1]).withColumn("block", F.col("idx")), "tree", "block"))
    return floors, _roots(floors[-1])


def _descend(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    for blocks in reversed(floors[1:]):
        above = _paths(blocks, above).select("row.*", "top", "path")
    return _paths(floors[0], above)


def _height(n: Column) -> Column:
    """Levels over ``n`` leaves: the number of binary digits of n - 1."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", tree_col: str = "lang",
             keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot``, ``root``, ``path`` and the columns to ``keep``.

    A leaf is the digest of a row's ``fields``. Rows with one value of ``tree_col``
    form a tree, in ascending order of their integer ids; two neighbours at a time
    become the digest of both, a last one without neighbour that of itself, up to
    the ``subroot``. The subroots, NULL first and then in UTF-8 order, form the tree
    that ends in ``root``. ``path`` lists for each level the digests ``before`` and
    ``after`` the node; with ``folded`` it proves the leaf.

    Rows without an id come first in their tree. They and rows that share an id are
    leaves of their own, in order of their digests. No documents give no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(key.alias("tree"), F.col(id_col).cast("long").alias("id"), leaf_digest(*fields).alias("node"),
                                F.struct(*keep, F.lit(0).alias("_")).alias("kept")), "leaves")
    placed, trees = _placed(leaves)
    largest, n_trees = trees.agg(F.max(_height(F.col("n"))), F.count("*")).first()
    floors, subroots = _tower(placed.select("tree", "idx", _height(F.col("n")).alias("up"), "id", "node", "kept"),
                              largest or 0, "id", F.col("node").alias("leaf"), "kept")
    high = max(n_trees - 1, 0).bit_length()
    tops = subroots.select(F.col("tree").alias("name"), "node").join(trees.select(F.col("tree").alias("name"), "idx"), "name").select(
        F.lit("").alias("tree"), "idx", F.lit(high).alias("up"), "node", "name", F.col("node").alias("subroot"))
    upper, root = _tower(tops, high, "name", "subroot")
    above = root.select("tree", F.col("idx").alias("block"), F.array().cast(STEP).alias("path"),
                        F.struct(F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root")).alias("top"))
    above = _descend(upper, above).select(
        F.col("row.name").alias("tree"), F.lit(0).cast("long").alias("block"), "path",
        F.struct("row.subroot", "top.root").alias("top"))
    return _descend(floors, above).select(
        F.col("row.id").cast(docs.schema[id_col].dataType).alias(id_col), "row.leaf", "top.subroot", "top.root", "path",
        *(F.col("row.kept")[c].alias(c) for c in keep))


def audited(docs: DataFrame, found: Mapping[str, str], fields: Sequence[str] = FIELDS, **options: str) -> DataFrame:
    """The manifest of ``docs``, with a check of the values that were found later.

    ``found`` names for some of the ``fields`` the column that holds the value as
    found. Each row has its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (digest of its siblings), ``folded_root``, to which the values found lead, and
    ``verified``: whether that is the root.
    """
    same = reduce(and_, (F.col(f).eqNullSafe(F.col(c)) for f, c in found.items()), F.lit(True))
    seen = docs.withColumn("_found", F.when(~same, leaf_digest(*(found.get(f, f) for f in fields))))
    rows = manifest(seen, fields, keep=["_found"], **options)
    return rows.withColumn("folded_root", folded(F.coalesce("_found", "leaf"), F.col("path"))).select(
        rows.columns[0], "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))

"""Near-duplicate documents by MinHash with tensored bands and a check on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.exprs import broadcast_if_bounded
from dbvitals.llm.common import stored
from dbvitals.llm.components import connected_components

# Two collections of SIDE bands, each of ROWS minhashes. Every pair of a band from either
# collection is the key of a table: 64 tables of 6 minhashes from 48 minhashes instead of 384.
# Two sets of similarity 0.85 share a key with a chance of 0.999, two of 0.9 with 0.99997.
SIDE, ROWS = 8, 3
HASHES = 2 * SIDE * ROWS
# Sets that agree in so few minhashes aren't compared: at a similarity of 0.85 one pair in 100,000.
LEAST_ALIKE = 28
FACTORS = np.random.default_rng(7).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
# Sketches compared at once in a task, and shingles in a block of sets; more are dealt over pairs of blocks.
BLOCK, BLOCK_SHINGLES, SET_COST = 1024, 1 << 20, 512
STEP = 1 << 12
MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash of the elements that stand side by side, which depends on their order."""
    out = np.zeros_like(hashes[0])
    for h in hashes:
        out = out * MIX + h
    out ^= out >> np.uint64(32)
    return out * np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Hashes of the distinct word shingles of the text in lower case (A-Z); fewer words are one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    return np.unique(_joined([hashes[k:len(words) - width + k + 1] for k in range(width)]))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    least = np.full(HASHES, ~np.uint64(0))
    for at in range(0, len(shingles), STEP):
        np.minimum(least, (shingles[at:at + STEP] * FACTORS[:, None]).min(axis=1), out=least)
    return least


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch[1]:
            found = shingle_set((text.as_py() or "").encode(), shingle)
            if not len(found):
                rows.append((0, None, None, None))
                continue
            least = minhashes(found)
            bands = _joined([np.arange(2 * SIDE, dtype=np.uint64), *least.reshape(-1, ROWS).T])
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bands.view(np.int64), least.astype(np.uint8).tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()])]
        yield pa.RecordBatch.from_arrays([batch[0], *columns], ["id", "n", "print", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set((text.as_py() or "").encode(), shingle).tobytes() for text in batch[0]]
        yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(f) for f in found], pa.binary()),
                                          pa.array(found, pa.binary())], ["print", "shingles"])


def _cells(members: DataFrame, key: str, blocks: DataFrame, value: str) -> DataFrame:
    """Lists of members that share a key, so that each two of them meet in a list.

    ``blocks`` says into how many blocks the members of a large key are dealt; each
    pair of its blocks is a list of its own.
    """
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))
    return (members.join(blocks, key, "left").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0)))))
            .groupBy(key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .agg(F.collect_list(F.struct("node", value)).alias("cell")).where(F.size("cell") > 1).select("cell"))


def _stars(nodes: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link for each member that ``near`` connects, directly or not, to an earlier one."""
    first = np.arange(len(nodes), dtype=np.int32)
    while True:
        least = np.where(near, first, np.int32(len(nodes))).min(axis=1)
        least = least[least]
        if (least == first).all():
            linked = np.flatnonzero(first != np.arange(len(nodes)))
            return nodes[first[linked]], nodes[linked]
        first = least


def _alike(sketches: np.ndarray) -> np.ndarray:
    """Which sketches agree in more than ``LEAST_ALIKE`` minhashes."""
    step = max(1, (1 << 22) // sketches.size)
    return np.concatenate([np.count_nonzero(sketches[at:at + step, None] == sketches, axis=2) > LEAST_ALIKE
                           for at in range(0, len(sketches), step)])


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have at least ``percent`` hundredths of their union in common."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[shingle], np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.where(shared[shingle], column, len(count)), kind="stable")[:count[shared].sum()]
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(shared.sum()), STEP):
        a, b = np.searchsorted(column, [first, first + STEP])
        has = np.zeros((len(sets), STEP), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += (has @ has.T).astype(np.int64)
    np.fill_diagonal(common, sizes)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _links(nodes: list[np.ndarray], others: list[np.ndarray]) -> pa.RecordBatch:
    none = np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *x])) for x in (nodes, others)], ["a", "b"])


def _alike_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, members = batch[0], batch[0].flatten()
        nodes = members.field("node").to_numpy()
        sketches = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
        ends = np.append(0, np.cumsum(cells.value_lengths().to_numpy()))
        # Most keys have two members, whose sketches are compared all at once.
        two = ends[:-1][np.diff(ends) == 2]
        two = two[np.count_nonzero(sketches[two] == sketches[two + 1], axis=1) > LEAST_ALIKE]
        found = [(nodes[two], nodes[two + 1])]
        for a, b in zip(ends, ends[1:]):
            if b - a > 2:
                found.append(_stars(nodes[a:b], _alike(sketches[a:b])))
        yield _links(*zip(*found))


def _similar_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in batch[0]:
            sets = [np.frombuffer(s, np.uint64) for s in cell.values.field("shingles").to_pylist()]
            found = _stars(cell.values.field("node").to_numpy(), _similar(sets, percent))
            yield _links(*([x] for x in found))


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect sets which share a table key and have similar sketches.

    A band that only one set has can't be part of a shared key, so it is left out
    before the keys are formed.
    """
    bands = sets.select("node", F.posexplode("bands").alias("place", "band"))
    repeated = bands.groupBy("band").count().where("count > 1").select("band")
    first = F.col("place") < SIDE
    open_ = bands.join(repeated, "band", "left_semi").groupBy("node").agg(
        F.collect_list(F.when(first, F.col("band"))).alias("one"), F.collect_list(F.when(~first, F.col("band"))).alias("two"))
    keys = stored(open_.join(sets.select("node", "sketch"), "node").withColumn("one", F.explode("one")).select(
        "node", "sketch", "one", F.explode("two").alias("two")).select("node", "sketch", F.xxhash64("one", "two").alias("key")), "keys")
    blocks = keys.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    return _cells(keys, "key", broadcast_if_bounded(blocks), "sketch").mapInArrow(_alike_links, "a long, b long").distinct()


def similar_links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each cluster whose shingles are similar, read from the texts."""
    wanted = stored(clusters.join(sets, "node").select("node", "component", "print", "first", "n"), "wanted")
    named = broadcast_if_bounded(wanted.select("first").distinct())
    texts = docs.join(named, F.col("id").eqNullSafe(F.col("first")), "left_semi").select("text")
    full = texts.mapInArrow(partial(_sets, shingle=shingle), "print binary, shingles binary").join(
        wanted.select("node", "component", "print"), "print").dropDuplicates(["node"])
    blocks = wanted.groupBy("component").agg(F.sum(F.col("n") + SET_COST).alias("size")).where(F.col("size") > BLOCK_SHINGLES).select(
        "component", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return _cells(full, "component", broadcast_if_bounded(blocks), "shingles").mapInArrow(
        partial(_similar_links, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 85,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked whose sets of word shingles have at least ``percent``
    hundredths of their union in common; ``component_id`` is the smallest id that
    links reach, and that document is ``kept``. Candidates come from tables of
    minhashes; all of them are checked on full sets.

    A document with fewer words than a shingle has them all as its only shingle;
    one without words (or a NULL text) is linked with nothing. Repeated rows each
    keep a row. A NULL id names no component unless all its ids are NULL, and only
    then is it kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    prints = stored(docs.mapInArrow(partial(_sketches, shingle=shingle),
                                    f"id {kind}, n long, print binary, bands array<long>, sketch binary"), "shingle-sketches")
    # Documents with equal sets are one node from here on.
    sets = stored(prints.where("n > 0").groupBy("print").agg(
        F.min("id").alias("first"), *(F.first(c).alias(c) for c in ("n", "bands", "sketch")))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    clusters = connected_components(candidate_links(sets))
    groups = stored(connected_components(similar_links(docs, sets, clusters, shingle, percent))
                    .join(sets.select("node", "print", "first"), "node"), "groups")
    named = groups.join(groups.groupBy("component").agg(F.min("first").alias("smallest")), "component").select("print", "smallest")
    classes = sets.select("print", "first").join(named, "print", "left").select(
        "print", F.coalesce("smallest", "first").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return prints.select("id", "n", "print").join(classes, "print", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))

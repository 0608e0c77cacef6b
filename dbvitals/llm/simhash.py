"""Near-duplicate documents by SimHash fingerprints compared in bit-sliced form."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.exprs import broadcast_if_bounded
from dbvitals.llm.common import put_back, set_aside, stored
from dbvitals.llm.components import connected_components

BITS = 64
SEED = 42
# Fingerprints compared at once in one task; a larger bucket is dealt over pairs of blocks.
BLOCK = 4096
# Shingles whose bits are counted, and fingerprints that are compared, in one numpy step.
STEP = 1 << 14
QUERIES = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased (A-Z) word shingles: a bit is set where over half of the hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[k:] for k in range(shingle)))),
                             repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, STEP):
        bits = np.unpackbits(hashes[at:at + STEP].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint((t.as_py() or "").encode(), shingle) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])


def _still_open(far: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """``far`` and arrays that go with it, without the words in which all 64 distances exceed the radius."""
    near = far != ~np.uint64(0)
    if near.all():
        return [far, *others]
    return [np.broadcast_to(x, far.shape)[near] for x in (far, *others)]


def within_radius(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, a bit row of those that differ from it in at most ``radius`` bits.

    Bit planes hold one bit of 64 fingerprints a word, so each step updates 64
    distances. Carry-save counters start at ``-radius - 1`` modulo their range, so
    their overflow says that the radius is exceeded; a word in which that holds for
    all, the query itself aside, is left out of the remaining planes.
    """
    n = len(prints)
    padded = np.zeros(-(-n // BITS) * BITS, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    real = np.packbits(np.arange(len(padded)) < n, bitorder="little").view(np.uint64)
    wide, ones = max(1, int(radius + 1).bit_length()), ~np.uint64(0)
    start = (1 << wide) - radius - 1
    near = np.zeros((n, planes.shape[1]), np.uint64)
    for at in range(0, n, QUERIES):
        queries = np.arange(at, min(at + QUERIES, n))
        rows, columns = queries[:, None], np.arange(planes.shape[1])[None, :]
        own = np.uint64(1) << (queries % BITS).astype(np.uint64)
        counters = [np.full((len(queries), planes.shape[1]), ones if start >> k & 1 else 0, np.uint64)
                    for k in range(wide)]
        far = np.broadcast_to(~real, counters[0].shape).copy()
        far[queries - at, queries // BITS] |= own
        for b in range(BITS):
            carry = planes[b][columns] ^ np.where(bits[rows, b] == 1, ones, np.uint64(0))
            for c in counters:
                c ^= carry
                carry &= ~c
            far |= carry
            if b % 8 == 7:
                far, rows, columns, *counters = _still_open(far, rows, columns, *counters)
                if not far.size:
                    break
        near[rows, columns] = ~far
        near[queries, queries // BITS] |= own
    return near


def local_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Star links (first, other) that join what ``radius`` joins among distinct fingerprints."""
    near = within_radius(prints, radius)
    unseen = np.bitwise_or.reduce(near, axis=0)
    first, other = [], []
    for i in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1):
        if not int(unseen[i // BITS]) >> int(i % BITS) & 1:
            continue
        front, group = np.array([i]), []
        while len(front):
            reached = np.bitwise_or.reduce(near[front], axis=0) & unseen
            unseen &= ~reached
            front = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little"))
            group.append(front)
        members = np.concatenate(group)
        members = members[members != i]
        first.append(np.full(len(members), prints[i]))
        other.append(prints[members])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *first]), np.concatenate([none, *other])


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in batch.column(0):
            found = local_links(cell.values.to_numpy().view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])


def _bucket_keys(radius: int) -> Column:
    """Keys of which two fingerprints within ``radius`` share at least one.

    Of radius + 2 bands, at most ``radius`` hold a differing bit, so two are equal.
    """
    n = radius + 2
    edges = [BITS * k // n for k in range(n + 1)]
    bands = [F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
             for lo, hi in zip(edges, edges[1:])]
    return F.array(*(F.struct(F.lit(k).alias("pair"), bands[i].alias("x"), bands[j].alias("y"))
                     for k, (i, j) in enumerate(combinations(range(n), 2))))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``print``) within ``radius`` bits.

    Fingerprints meet in buckets of equal band pairs. A bucket above ``BLOCK`` is
    dealt by hash into blocks, and each pair of blocks is compared in a task of its
    own. A cell returns at most one link for each member, never all pairs.
    """
    keyed = prints.select("print", F.explode(_bucket_keys(radius)).alias("key"))
    large = broadcast_if_bounded(
        keyed.groupBy("key").count().where(F.col("count") > BLOCK)
        .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), "blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))
    cells = (keyed.join(large, "key", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0)))))
             .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1).select("prints"))
    return cells.mapInArrow(partial(_linked, radius=radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links reach. A NULL text counts as
    empty; documents without words have fingerprint zero and are linked like any
    others. A document with fewer words than a shingle has them all as its only
    shingle. Repeated rows each keep a row. A NULL id stays NULL and names no
    component unless all ids of the component are NULL. Other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), text_col)
                    .mapInArrow(partial(_fingerprints, shingle=shingle),
                                f"id {docs.schema[id_col].dataType.simpleString()}, print long"), "fingerprints")
    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    groups = stored(connected_components(fingerprint_links(firsts.select("print"), radius))
                    .withColumnRenamed("node", "print").join(firsts, "print"), "groups")
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    named = groups.join(smallest, "component").select("print", "smallest")
    classes = firsts.join(named, "print", "left").select("print", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(classes, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest id.

    All columns are kept as they are. Each row is a document of its own, whatever its
    id: rows of one id with different texts all stay, and a NULL id counts as the largest.
    """
    rows = stored(set_aside(docs, text_col).withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, shingle, radius, "row").select("row", "component_id")
    name = F.col("doc")[id_col]
    first = F.min(F.struct(name.isNull().alias("unnamed"), name.alias("id"), "row"))
    kept = groups.join(rows.select("row", "doc"), "row").groupBy("component_id").agg(first["row"].alias("row"))
    return put_back(rows.join(kept, "row", "left_semi"), docs.columns, text_col)

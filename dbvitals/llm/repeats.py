"""Repeated passages: equal runs of bytes or of words anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.exprs import broadcast_if_bounded
from dbvitals.llm.common import stored
from dbvitals.llm.files import read_range, write_file
from dbvitals.session import fresh_path

# Texts that are hashed together, and fingerprints that are sorted together, in one task.
BLOCK_BYTES, BUCKET_KEYS = 4 << 20, 2 << 20
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage.

    ``cover`` is a difference cover modulo ``period``: of two equal passages at any
    offsets, some position falls on the cover in both. Hence windows that start on
    the cover and are ``period - 1`` shorter than a passage show all repeats.
    """

    length: int
    period: int
    cover: tuple[int, ...]
    by_words: bool
    earlier_only: bool

    @property
    def anchor(self) -> int:
        return self.length - self.period + 1


# Perfect difference sets: each non-zero difference modulo the period occurs once.
BYTES_200 = Passages(200, 133, (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109), by_words=False, earlier_only=False)
WORDS_13 = Passages(13, 7, (0, 1, 3), by_words=True, earlier_only=True)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += b
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(29)
    return out


def window_hashes(symbols: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """64-bit fingerprints of all windows of each of the ascending ``lengths``, by doubling one window."""
    found, out, size = [], _mix(symbols, np.uint64(1)), 1
    for length in lengths:
        if len(symbols) < length:
            found.append(np.zeros(0, np.uint64))
            continue
        while 2 * size <= length:
            out, size = _mix(out[:-size], out[size:]), 2 * size
        found.append(_mix(out[:len(out) - (length - size)], out[length - size:]) if size < length else out)
    return found


class Block:
    """Some documents of one task: their symbols in a row and where each document ends."""

    def __init__(self, row: dict, kind: Passages) -> None:
        self.kind, self.ids, self.twice = kind, row["ids"], row["twice"]
        data = zstandard.decompress(read_range(row["uri"], row["at"], row["size"]))
        ends = np.array([0, *row["ends"]])
        self.texts = [data[a:b] for a, b in zip(ends, ends[1:])]
        if kind.by_words:
            self.texts = [t.split() for t in self.texts]
            n = sum(map(len, self.texts))
            self.symbols = np.fromiter((xxhash.xxh64_intdigest(w) for t in self.texts for w in t), np.uint64, n)
        else:
            self.symbols = np.frombuffer(data, np.uint8).astype(np.uint64)
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.ends = np.cumsum(self.sizes)

    def _starts(self, length: int) -> np.ndarray:
        """Whether a window of ``length`` that starts there stays in its document."""
        inside = np.zeros(len(self.symbols) + 1, np.int32)
        fits = self.sizes >= length
        np.add.at(inside, (self.ends - self.sizes)[fits], 1)
        np.add.at(inside, (self.ends - length + 1)[fits], -1)
        return np.cumsum(inside)[:-1] > 0

    def _on_cover(self) -> np.ndarray:
        """Starts of the windows on the cover, counted from each document's start."""
        offset = np.arange(len(self.symbols)) - np.repeat(self.ends - self.sizes, self.sizes)
        on_cover = np.isin(np.arange(self.kind.period), self.kind.cover)
        return np.flatnonzero(on_cover[offset % self.kind.period] & self._starts(self.kind.anchor))

    def anchors(self) -> np.ndarray:
        """Fingerprints of the windows on the cover."""
        return window_hashes(self.symbols, self.kind.anchor)[0][self._on_cover()]

    def passages(self, anchor_flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of passages that hold a repeated anchor, and their fingerprints."""
        at = self._on_cover()
        anchors, passages = window_hashes(self.symbols, self.kind.anchor, self.kind.length)
        found = np.zeros(len(self.symbols) + self.kind.period + 1, np.int64)
        found[at + 1] = _flags_of(anchors[at], anchor_flags)
        found = np.cumsum(found)
        near = found[self.kind.period:][:len(self.symbols)] > found[:len(self.symbols)]
        starts = np.flatnonzero(near & self._starts(self.kind.length))
        return starts, passages[starts]

    def document_ids(self, starts: np.ndarray) -> np.ndarray:
        ids = np.array([NO_ID if i is None else i for i in self.ids], np.int64)
        return ids[np.searchsorted(self.ends, starts, "right")]

    def covered(self, anchor_flags: np.ndarray, passage_flags: np.ndarray) -> np.ndarray:
        """Symbols inside repeated passages."""
        starts, keys = self.passages(anchor_flags)
        if self.kind.earlier_only:
            unique, place = np.unique(keys, return_inverse=True)
            ids = self.document_ids(starts)
            least = np.full(len(unique), NO_ID)
            np.minimum.at(least, place, ids)
            starts = starts[passage_flags[place] | (ids > least[place])] if len(unique) else starts
        else:
            starts = starts[_flags_of(keys, passage_flags)]
        change = np.zeros(len(self.symbols) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.kind.length, -1)
        return np.cumsum(change)[:-1] > 0


def _flags_of(keys: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs again: in another block or in this one."""
    if not len(keys):
        return np.zeros(0, bool)
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return (elsewhere | (count > 1))[place]


def _without_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, ``twice``, ``copy``): whether a text occurs again, and in a row of a smaller id."""
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("digest"))
    again = broadcast_if_bounded(named.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                                 .where("n > 1").select("digest", "first"))
    return named.join(again.withColumn("twice", F.lit(True)), "digest", "left").select(
        "id", "text", F.coalesce("twice", F.lit(False)).alias("twice"),
        (F.coalesce("twice", F.lit(False)) & ~F.col("id").eqNullSafe(F.col("first"))).alias("copy"))


def _blocks(texts: DataFrame, folder: str) -> DataFrame:
    """The texts in blocks of about ``BLOCK_BYTES``, each a range of a file under ``folder``.

    Later steps pass on where a block is and read it themselves, so texts are never shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, coder, rows = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=1), []
        at = 0

        def coded(held: list[tuple]) -> bytes:
            nonlocal at
            ids, texts, twice = zip(*held)
            data = coder.compress(b"".join(texts))
            rows.append({"block": first + len(rows), "ids": ids, "twice": twice, "at": at, "size": len(data),
                         "ends": np.cumsum([len(t) for t in texts]).tolist()})
            at += len(data)
            return data

        def blocks() -> Iterator[bytes]:
            held, size = [], 0
            for batch in batches:
                for doc, text, twice in zip(batch[0].to_pylist(), batch[1], batch[2].to_pylist()):
                    held.append((doc, text.as_py().encode(), twice))
                    size += len(held[-1][1])
                    if size >= BLOCK_BYTES:
                        yield coded(held)
                        held, size = [], 0
            if held:
                yield coded(held)

        waiting = blocks()
        start = next(waiting, None)
        if start is not None:
            uri = write_file(folder, f"texts-{uuid4().hex}.bin", chain([start], waiting))
            yield pa.RecordBatch.from_pylist([{**row, "uri": uri} for row in rows], schema=pa.schema({
                "block": pa.int64(), "ids": pa.list_(pa.int64()), "twice": pa.list_(pa.bool_()), "ends": pa.list_(pa.int64()),
                "uri": pa.string(), "at": pa.int64(), "size": pa.int64()}))

    return stored(texts.mapInArrow(
        run, "block long, ids array<long>, twice array<boolean>, ends array<long>, uri string, at long, size long"), "text-blocks")


def _joined_flags(rows: list[dict] | None) -> np.ndarray:
    """One flag for each distinct key of a block in ascending order; buckets are ranges of keys."""
    parts = [np.unpackbits(np.frombuffer(r["flags"], np.uint8), count=r["n"]) for r in sorted(rows or [], key=lambda r: r["bucket"])]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)


def _seen_elsewhere(blocks: DataFrame, keys_of: Callable[[Block, dict], tuple[np.ndarray, np.ndarray | None]],
                    kind: Passages, n_tasks: int, n_buckets: int, name: str) -> DataFrame:
    """(block, ``name``): for each distinct key of a block, whether another block has it.

    A block sends each key once, however often it has it, so no key is frequent.
    Keys are dealt by their range into buckets that are sorted one at a time. With
    document ids, only blocks count whose smallest id for the key is smaller.
    """
    edges = (np.arange(1, n_buckets, dtype=np.float64) * (2.0 ** 64 / n_buckets)).astype(np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, ids = keys_of(Block(row, kind), row)
                order = np.argsort(keys) if ids is None else np.lexsort((ids, keys))
                keys = keys[order]
                new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
                keys, ids = keys[new], None if ids is None else ids[order][new]
                cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                rows = [(b, row["block"], keys[i:j].tobytes(), None if ids is None else ids[i:j].tobytes())
                        for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows) if rows else repeat([], 4), [pa.int32(), pa.int64(), pa.binary(), pa.binary()])],
                    ["bucket", "block", "keys", "ids"])

    def compare(bucket: pa.Table) -> pa.Table:
        raw = [x.as_py() for x in bucket["keys"]]
        sizes = np.array([len(x) // 8 for x in raw])
        keys = np.frombuffer(b"".join(raw), np.uint64)
        if bucket["ids"].null_count:
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            found = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        else:
            ids = np.frombuffer(b"".join(x.as_py() for x in bucket["ids"]), np.int64)
            order = np.lexsort((ids, keys))
            starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
            least = np.repeat(ids[order][starts], np.diff([*starts, len(keys)]))
            found = ids[order] > least
        flags = np.zeros(len(keys), bool)
        flags[order] = found
        packed = [np.packbits(f).tobytes() for f in np.split(flags, np.cumsum(sizes)[:-1])]
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "n": pa.array(sizes, pa.int32()),
                         "flags": pa.array(packed, pa.binary())})

    sent = blocks.repartition(n_tasks).mapInArrow(send, "bucket int, block long, keys binary, ids binary")
    answers = sent.groupBy("bucket").applyInArrow(compare, "block long, bucket int, n int, flags binary")
    return stored(answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "flags")).alias(name)), name)


def without_repeats(docs: DataFrame, kind: Passages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n``, ``n_removed``, ``n_spans``, ``kept``) of every document without its repeated passages.

    ``n`` and ``n_removed`` count bytes or words, ``n_spans`` the unbroken runs that
    were removed, and ``kept`` is what is left (words joined by one space), as
    bytes. Passages are judged on the texts as given and lie within one document.
    For ``BYTES_200`` a passage goes wherever it occurs more than once, for
    ``WORDS_13`` wherever a document with a smaller id has it; a NULL id counts as
    the largest. A NULL text is empty; repeated rows are documents of their own.
    Passages are compared by 64-bit fingerprints. Of equal texts only that of the
    smallest id is compared with others; the rest are known to repeat.
    """
    texts = _without_copies(docs, id_col, text_col)
    blocks = _blocks(texts.where("NOT copy").drop("copy"), fresh_path(docs.sparkSession, "texts"))
    n_blocks, size = blocks.agg(F.count("*"), F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0))).first()
    n_buckets = max(8, int(size // (6 if kind.by_words else 1) // BUCKET_KEYS) // 2)
    n_tasks = max(docs.sparkSession.sparkContext.defaultParallelism, n_blocks // 4)
    anchors = _seen_elsewhere(blocks, lambda b, row: (b.anchors(), None), kind, n_tasks, n_buckets, "anchors")

    def passages(block: Block, row: dict) -> tuple[np.ndarray, np.ndarray | None]:
        starts, keys = block.passages(_joined_flags(row["anchors"]))
        return keys, block.document_ids(starts) if kind.earlier_only else None

    marked = _seen_elsewhere(blocks.join(anchors, "block", "left"), passages, kind, n_tasks, n_buckets, "passages")

    def result(doc: int | None, text: bytes | list[bytes], gone: np.ndarray) -> tuple:
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = (b" ".join(w for w, g in zip(text, gone.tolist()) if not g) if kind.by_words
                else np.frombuffer(text, np.uint8)[~gone].tobytes())
        return doc, len(text), int(gone.sum()), runs, kept

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), [*[pa.int64()] * 4, pa.binary()])], [id_col, "n", "n_removed", "n_spans", "kept"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, kind)
                gone = block.covered(_joined_flags(row["anchors"]), _joined_flags(row["passages"]))
                rows = []
                for doc, text, end, twice in zip(block.ids, block.texts, block.ends, block.twice):
                    own = gone[end - len(text):end]
                    if twice and not kind.earlier_only and len(text) >= kind.length:
                        own[:] = True
                    rows.append(result(doc, text, own))
                yield table(rows)

    def cut_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode() for t in batch[1]]
            texts = [t.split() for t in texts] if kind.by_words else texts
            yield table([result(doc, t, np.full(len(t), len(t) >= kind.length)) for doc, t in zip(batch[0].to_pylist(), texts)])

    schema = f"`{id_col}` long, n long, n_removed long, n_spans long, kept binary"
    copies = texts.where("copy").select("id", "text").mapInArrow(cut_copies, schema)
    return (blocks.join(anchors, "block", "left").join(marked, "block", "left").repartition(n_tasks)
            .mapInArrow(cut, schema).unionByName(copies))

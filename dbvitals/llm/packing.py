"""Packing documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dbvitals.llm.tokens import WordEncoder, shared_tokenizer

# Sequences that one task can number.
TASK_SEQUENCES = 1 << 36
SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


class OpenWindows:
    """Windows of ``size`` tokens that are partly filled, by their fill level.

    ``counts[h]`` is how many are filled to level h. A piece goes where it makes
    the sum of the squared counts smallest, which keeps all levels available and
    so lets later pieces fill windows to the brim.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.members: list[list[list]] = [[] for _ in range(size + 1)]

    def place(self, piece: object, length: int) -> list | None:
        """Put a piece of 1 to ``size`` tokens into a window; return the window's pieces once it is full."""
        # What the sum gains by moving a window from level h to h + length; full windows leave.
        change = 2 * (self.counts[length:] - self.counts[:self.size + 1 - length] + 1)
        change[-1] -= 1
        change[self.counts[:len(change)] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[length] + 1 if length < self.size else 0
        level = int(change.argmin())
        window = self.members[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            return window
        self.counts[level + length] += 1
        self.members[level + length].append(window)
        return None

    def rest(self) -> Iterator[list[object]]:
        """The windows that never became full, the fullest first."""
        for level in reversed(self.members):
            yield from level


def _move(loose: deque[tuple], window: list[tuple], need: int) -> int:
    """Move the next loose piece, or its first ``need`` tokens, into ``window``; return how many it got."""
    doc, start, ids, total = loose.popleft()
    window.append((doc, start, ids[:need], total))
    if len(ids) > need:
        loose.appendleft((doc, start + need, ids[need:], total))
    return len(window[-1][2])


def _filled(windows: Iterable[list[tuple]], size: int) -> Iterator[list[tuple]]:
    """Full sequences from partly filled ``windows``, the fullest first, and powers of two for the last tokens.

    The emptiest windows are taken apart, and their pieces cut, to fill the others.
    """
    queue, loose = deque(windows), deque()
    while queue:
        window = queue.popleft()
        need = size - sum(len(piece[2]) for piece in window)
        while need and (loose or queue):
            if not loose:
                loose.extend(queue.pop())
            need -= _move(loose, window, need)
        if need:
            loose.extend(window)
        else:
            yield window
    left = sum(len(piece[2]) for piece in loose)
    while left:
        length = need = 1 << (left.bit_length() - 1)
        sequence = []
        while need:
            need -= _move(loose, sequence, need)
        left -= length
        yield sequence


def pack(documents: Iterator[tuple[object, np.ndarray]], size: int) -> Iterator[list[tuple]]:
    """Sequences as lists of (document, start, ids, tokens of the document).

    Documents are taken in turn. Whole windows of a long document stand alone and
    its remainder is placed. At the end the emptiest open windows fill the others,
    and a few last tokens make sequences of a power of two, so nothing is padded.
    """
    windows = OpenWindows(size)
    for doc, ids in documents:
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            yield [(doc, start, ids[start:start + size], len(ids))]
        if whole < len(ids):
            full = windows.place((doc, whole, ids[whole:], len(ids)), len(ids) - whole)
            if full:
                yield full
    yield from _filled(windows.rest(), size)


def packed(docs: DataFrame, tokenizer_path: str, size: int = 4096, with_ids: bool = True,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its id, ``start`` and ``length`` in the document's
    ids, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, on
    request, the ``ids`` themselves (little-endian 32-bit).

    Each scan task packs its own documents, so nothing is shuffled, and holds only
    the windows that are still open. Every document ends with an end id, also one
    with a NULL or empty text; repeated rows are packed each. Sequences have
    ``size`` tokens, or a power of two for the few last ones of a task.
    """
    definition = shared_tokenizer(docs.sparkSession, tokenizer_path)
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, *(x.split()[0] for x in SCHEMA.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = WordEncoder.of(definition), TaskContext.get().partitionId() * TASK_SEQUENCES
        id_type: list[pa.DataType] = []

        def documents() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                id_type[:] = [batch.schema.field(0).type]
                yield from zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)))

        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(names)
            types = [id_type[0], *[pa.int64()] * 6, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for n, sequence in enumerate(pack(documents(), size), first):
            offset = 0
            for doc, start, ids, total in sequence:
                raw = ids.tobytes()
                rows.append((doc, start, len(ids), crc32(raw), total, n, offset, raw if with_ids else None))
                offset += len(ids)
            if len(rows) >= 2000:
                yield flush()
                rows.clear()
        if rows:
            yield flush()

    out = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {SCHEMA}")
    return out if with_ids else out.drop("ids")

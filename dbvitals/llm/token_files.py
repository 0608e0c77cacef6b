"""Token ids of a corpus in compressed binary files, in the order of the documents' ids."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.llm.common import stored
from dbvitals.llm.files import read_range, write_file
from dbvitals.llm.id_coder import decode_block, encode_block
from dbvitals.llm.tokens import WordEncoder, shared_tokenizer

# A block is closed with the document that brings it to so many ids.
BLOCK_IDS = 1 << 20
LISTED = struct.Struct("<II")
NO_ID = np.iinfo(np.int64).min


def _block(docs: list[int | None], ids: list[np.ndarray]) -> bytes:
    """The documents' ids and lengths, then the coded token ids."""
    table = np.array([[NO_ID if d is None else d for d in docs], [len(x) for x in ids]], "<i8")
    listed = compress(table.tobytes(), 1)
    return LISTED.pack(len(docs), len(listed)) + listed + encode_block(np.concatenate(ids))


def read_block(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, token ids) of a block in turn."""
    n, size = LISTED.unpack_from(data)
    docs, lengths = np.frombuffer(decompress(data[LISTED.size:LISTED.size + size]), "<i8").reshape(2, n)
    ids, ends = decode_block(data[LISTED.size + size:]), np.cumsum(lengths)
    for doc, start, end in zip(docs.tolist(), ends - lengths, ends):
        yield None if doc == NO_ID else doc, ids[start:end]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's token ids under ``folder``; return the index of the blocks.

    Files follow each other by document id (an integer; NULL first), and so do the
    documents in them. A file is a row of independent blocks, so a reader needs
    only the block it wants. The index has ``uri``, ``at`` and ``size`` of each
    block and ``first``, the number of ids before it in the whole corpus. A NULL or
    empty text has just its end id; repeated rows are all written.
    """
    definition = shared_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.of(definition), TaskContext.get().partitionId()
        rows, at, before = [], 0, 0

        def coded(names: list[int | None], ids: list[np.ndarray]) -> bytes:
            nonlocal at, before
            block = _block(names, ids)
            rows.append((at, len(block), before))
            at, before = at + len(block), before + sum(map(len, ids))
            return block

        def blocks() -> Iterator[bytes]:
            names, ids, held = [], [], 0
            for batch in batches:
                for doc, coded_text in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                    names.append(doc)
                    ids.append(coded_text)
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        yield coded(names, ids)
                        names, ids, held = [], [], 0
            if names:
                yield coded(names, ids)

        # Each block goes to the file as soon as it is coded; a task without documents writes none.
        waiting = blocks()
        first = next(waiting, None)
        if first is not None:
            uri = write_file(folder, f"ids-{part:08d}.bin", chain([first], waiting))
            columns = [[part] * len(rows), [uri] * len(rows), *zip(*rows), [before] * len(rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.string(), *[pa.int64()] * 4])],
                ["part", "uri", "at", "size", "before", "in_file"])

    ordered = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    index = stored(ordered.mapInArrow(run, "part long, uri string, at long, size long, before long, in_file long"), "token-index")
    # One row per file, so this window stays small.
    files = index.groupBy("part").agg(F.first("in_file").alias("ids")).select("part", F.coalesce(
        F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return index.join(files, "part").select("uri", "at", "size", (F.col("earlier") + F.col("before")).alias("first"))


def read_token_files(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, ``start``, ``ids``) of every document, read from the files of ``index`` block by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                docs, found, start = [], [], block["first"]
                starts = []
                for doc, ids in read_block(read_range(block["uri"], block["at"], block["size"])):
                    docs.append(doc)
                    starts.append(start)
                    found.append(ids.tobytes())
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()),
                                                  pa.array(found, pa.binary())], [id_col, "start", "ids"])

    spread = index.repartition(index.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInArrow(run, f"`{id_col}` long, start long, ids binary")

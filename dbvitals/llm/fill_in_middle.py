"""Fill-in-the-middle training texts: prefix, middle and suffix of a document in a new order."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Largest distance in bytes between a predicted and a true boundary, so that a residual takes one byte.
MAX_ERROR = 127
FORMS = "n long, form string, prefix_chars long, middle_chars long, output string"


class RankIndex:
    """Byte offset of every code point boundary of a UTF-8 text, as a piecewise linear model.

    A segment is a line between two boundaries that misses those between them by at
    most ``MAX_ERROR`` bytes; one that misses by more is halved. One residual per
    boundary makes each prediction exact.
    """

    def __init__(self, text: bytes) -> None:
        leads = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        offsets = np.append(np.flatnonzero(leads), len(text))
        self.n = len(offsets) - 1
        self.starts, self.lines, self.residuals = [], [], np.zeros(len(offsets), np.int8)
        waiting = [(0, self.n)]
        while waiting:
            first, last = waiting.pop()
            base, rise, run = int(offsets[first]), int(offsets[last] - offsets[first]), max(1, last - first)
            missed = offsets[first:last + 1] - (base + np.arange(last - first + 1) * rise // run)
            if np.abs(missed).max() > MAX_ERROR:
                half = (first + last) // 2
                waiting += [(half, last), (first, half)]
                continue
            self.residuals[first:last + 1] = missed
            self.starts.append(first)
            self.lines.append((base, rise, run))

    def offset(self, boundary: int) -> int:
        """Bytes before the code point number ``boundary``."""
        segment = int(np.searchsorted(self.starts, boundary, "right")) - 1
        base, rise, run = self.lines[segment]
        return base + (boundary - self.starts[segment]) * rise // run + int(self.residuals[boundary])


def _form(name: object, text: bytes, seed: int, share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    index = RankIndex(text)
    digest = sha256(f"{seed}:{'' if name is None else name}".encode()).digest()
    one, two, chance, order = (int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or chance % 100 >= share or any(m in text for m in marks):
        return index.n, "plain", None, None, text
    first, last = sorted((one % (index.n + 1), two % (index.n + 1)))
    a, b = index.offset(first), index.offset(last)
    prefix, suffix, middle = marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]
    if order % 100 < suffix_first:
        return index.n, "spm", first, last - first, suffix + prefix + middle
    return index.n, "psm", first, last - first, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, share: int = 90, suffix_first: int = 20, seed: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n`` code points, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``share`` percent of the texts are cut at two places and written as prefix,
    suffix and middle (``psm``), of these ``suffix_first`` percent as suffix, prefix
    and middle (``spm``); each part follows its mark. The others stay ``plain``, and
    so do texts that are empty (NULL too) or hold a mark. All choices follow from a
    hash of ``seed`` and the id, so reruns agree and rows that share an id (or have
    none) share their choices. Texts stay in their task and nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_form(name, text.as_py() or b"", seed, share, suffix_first)
                    for name, text in zip(batch[0].to_pylist(), batch[1].cast(pa.large_binary()))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch[0], *columns[:-1], columns[-1].cast(pa.string())],
                                             [id_col, *(f.split()[0] for f in FORMS.split(", "))])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {FORMS}")


def restored(form: Column | str = "form", output: Column | str = "output") -> Column:
    """The text that an ``output`` of ``fill_in_middle`` was made from."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))

    def between(start: str, end: str | None = None) -> Column:
        rest = F.split_part(output, F.lit(start), F.lit(2))
        return F.split_part(rest, F.lit(end), F.lit(1)) if end else rest

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE), between(SUFFIX, PREFIX)))
            .otherwise(output))

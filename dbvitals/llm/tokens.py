"""Token ids of texts, from a public tokenizer file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_ID = 2
# New words after which a worker forgets those it hasn't met since the last such moment: some 80 MB each time.
MAX_WORDS = 400_000
# Stands between words that are encoded in one call. No other text has its id.
MARK = b"\x01"
# Words in one call; the tokenizer's time for a text grows faster than its length.
CALL_WORDS = 64
# Tokenizers of this kind lower-case a text and part runs of letters from runs of other signs. A word of letters then
# has the ids of its lower-case form, found without regular expressions and normal forms, and those of signs after it.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
LETTER_RUNS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
BYTES = LETTER_RUNS["pretokenizers"][1]
# UTF-8 bytes of a-z, A-Z and the letters from \u00c0 to \u00ff, which all begin with C3 and have no other normal form.
LETTERS = bytes({*range(0x41, 0x5b), *range(0x61, 0x7b), *range(0x80, 0xc0), 0xc3} - {0x97, 0xb7})
# An apostrophe may belong to the letters after it, and < may begin a special token.
SIGNS = b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"
# Texts that are split into words together.
CHUNK_BYTES = 8 << 20


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text (a few MB), sent to every executor."""
    return spark.sparkContext.broadcast(Path(path).read_text())


class WordEncoder:
    """Ids of whole texts, where each distinct word is encoded once.

    For tokenizers that drop white space and never join characters across it, the
    ids of a text are those of its words in turn.
    """

    _latest: tuple[int, WordEncoder] | None = None

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._recent: dict[bytes, bytes] = {b"": b""}
        self._older: dict[bytes, bytes] = {}
        (self._mark,) = self._ids(MARK)
        self._letters = self._for_letters(definition)

    @classmethod
    def of(cls, definition: Broadcast) -> WordEncoder:
        """This worker's encoder, kept from task to task."""
        key = hash(definition.value)
        if cls._latest is None or cls._latest[0] != key:
            cls._latest = key, cls(definition.value)
        return cls._latest[1]

    def _for_letters(self, definition: str) -> Tokenizer | None:
        """The same model behind a split at spaces, if words of letters have the same ids there; else None."""
        parts = json.loads(definition)
        if (parts["normalizer"], parts["pre_tokenizer"]) != (LOWER_CASE, LETTER_RUNS) or not all(
                "<" in t["content"] for t in parts["added_tokens"]):
            return None
        return type(self._tokenizer).from_str(json.dumps(
            parts | {"normalizer": None, "added_tokens": [],
                     "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, BYTES]}}))

    def _ids(self, text: bytes) -> np.ndarray:
        return self._call(self._tokenizer, text.decode())

    @staticmethod
    def _call(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, tokenizer: Tokenizer, words: list[bytes]) -> None:
        """Encode words in one call, as each call costs more than a word."""
        text = (b" " + MARK + b" ").join(words).decode()
        ids = self._call(tokenizer, text.lower() if tokenizer is self._letters else text)
        raw, cuts = ids.tobytes(), (4 * np.flatnonzero(ids == self._mark)).tolist()
        self._recent.update(zip(words, map(raw.__getitem__, map(slice, [0, *(c + 4 for c in cuts)], [*cuts, len(raw)]))))

    def _knows(self, word: bytes) -> bool:
        if word not in self._recent:
            ids = self._older.get(word)
            if ids is None:
                return False
            self._recent[word] = ids
        return True

    def _lists(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words, each as bytes."""
        if len(self._recent) > MAX_WORDS:
            self._recent, self._older = {b"": b""}, self._recent
        found = list(map(self._recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        # New words of letters and others, each once, and words made of one of each.
        letters, others, joined = {}, {}, []
        for w in map(words.__getitem__, missing):
            if self._knows(w):
                continue
            stem = w.rstrip(SIGNS) if self._letters else b""
            if stem and not stem.translate(None, LETTERS):
                lower = stem.lower()
                if lower == w:
                    letters[w] = None
                    continue
                signs = w[len(stem):]
                joined.append((w, lower, signs))
                if not self._knows(lower):
                    letters[lower] = None
                if not self._knows(signs):
                    others[signs] = None
            elif MARK in w:
                self._recent[w] = self._ids(w).tobytes()
            else:
                others[w] = None
        for tokenizer, new in ((self._letters, list(letters)), (self._tokenizer, list(others))):
            for at in range(0, len(new), CALL_WORDS):
                self._learn(tokenizer, new[at:at + CALL_WORDS])
        for w, lower, signs in joined:
            self._recent[w] = self._recent[lower] + self._recent[signs]
        for i in missing:
            found[i] = self._recent[words[i]]
        return found

    def _encode_some(self, texts: pa.Array, end: np.ndarray) -> Iterator[np.ndarray]:
        # The end of a text counts as a word of its own, with the end id.
        split = pc.ascii_split_whitespace(texts)
        coded, ends = split.flatten().dictionary_encode(), np.diff(split.offsets.to_numpy()).cumsum()
        known = [*self._lists(coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()), end.tobytes()]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()), pa.int32()),
                                       pa.array(np.frombuffer(b"".join(known), "<u4")))
        places = np.insert(coded.indices.to_numpy(), ends, len(known) - 1)
        stops = sizes[places].cumsum()[ends + np.arange(len(ends))]
        yield from np.split(ids.take(pa.array(places)).flatten().to_numpy(), stops[:-1])

    def encode_all(self, texts: pa.Array, end_id: int = END_ID) -> Iterator[np.ndarray]:
        """Little-endian 32-bit ids of each text (NULL: empty) and the end id.

        Texts of some ``CHUNK_BYTES`` together are split into words at once, so a word
        that many of them hold is looked up once.
        """
        texts, end = pc.fill_null(texts, ""), np.array([end_id], "<u4")
        chunk = pc.cumulative_sum(pc.binary_length(texts).cast(pa.int64())).to_numpy() // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield from self._encode_some(texts[a:b], end)

    def encode(self, text: str | None, end_id: int = END_ID) -> np.ndarray:
        """The ids of one text, as in ``encode_all``."""
        return next(self.encode_all(pa.array([text], pa.string()), end_id))

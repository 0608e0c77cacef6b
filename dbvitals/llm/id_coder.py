"""Lossless coding of token ids: adaptive predictions of order 0 to 2 drive an entropy coder (rANS)."""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

HEADER = struct.Struct("<4sIIII")
MAGIC = b"IDR2"
MAX_LANES, LANE_LENGTH = 4096, 256
TABLE_BITS = 19
# Every id takes some of 2**31 parts; a lane's state stays below 2**63 and passes 32 bits at a time.
UNIT_BITS, WORD_BITS = 31, 32
# The model counts anew after each of its first steps, then whenever a quarter as many have been added.
COUNT_STEPS = 4


def _shares(counts: np.ndarray, bits: int) -> np.ndarray:
    """Bounds that share out ``2**bits`` parts along the last axis by counts, at least one part each."""
    n = counts.shape[-1]
    ends = np.cumsum(counts, axis=-1)
    out = np.zeros((*counts.shape[:-1], n + 1), np.int64)
    out[..., 1:] = ends * ((1 << bits) - n) // ends[..., -1:] + np.arange(1, n + 1)
    return out


class Predictor:
    """What the ids before suggest, learned alike by writer and reader.

    Order 2 and order 1 each remember the latest id seen after their context and how
    sure it is (0 to 3). How often either was right at each pair of certainties gives
    the weights of the mix; order 0 counts all ids and covers the rest.

    Lanes are chosen among by arithmetic: ``np.where`` takes several times as long where
    neighbours differ.
    """

    def __init__(self, lanes: int, vocabulary: int) -> None:
        self.vocabulary, self.bits = vocabulary, max(20, vocabulary.bit_length() + 2)
        self.last = self.older = np.zeros(lanes, np.int64)
        # Each context's id times 4, plus its certainty; order 1 follows order 2, by the id before.
        self.seen = np.zeros((1 << TABLE_BITS) + vocabulary, np.int32)
        self.at = np.empty((2, lanes), np.int64)
        # A case is a pair of certainties with what came: order 2 right, order 1 right or neither.
        self.cases, self.counts = np.ones((16, 3), np.int64), np.ones(vocabulary, np.int64)
        self.new, self.steps, self.next_count = [], 0, 1
        self.share()

    def share(self) -> None:
        """Parts of each case and id, by what was counted."""
        mix, ids = _shares(self.cases, UNIT_BITS - self.bits), _shares(self.counts, self.bits)
        self.case_start, self.case_width = (mix[:, :3] << self.bits).reshape(-1), np.diff(mix).reshape(-1)
        # Entry 0 stands for all ids, which a right suggestion takes.
        self.id_start, self.id_width = np.append(0, ids[:-1]), np.append(1 << self.bits, np.diff(ids))

    def look(self) -> np.ndarray:
        """The ids that order 2 and order 1 suggest for each lane."""
        key = self.older * 0x2C1B3C6D
        key += self.last
        key *= 0x1E3779B97F4A7C15
        key >>= 63 - TABLE_BITS
        np.bitwise_and(key, (1 << TABLE_BITS) - 1, out=self.at[0])
        np.add(self.last, 1 << TABLE_BITS, out=self.at[1])
        self.entries = self.seen.take(self.at)
        self.certainty = self.entries & 3
        self.first_case = (self.certainty[0] * 4 + self.certainty[1]) * 3
        return self.entries >> 2

    def learn(self, ids: np.ndarray, right: np.ndarray, case: np.ndarray) -> bool:
        """Take in the ids that came; ``right`` says which suggestions were right. True if the parts changed."""
        wrong, entries = ~right, self.entries
        entries += right & (self.certainty < 3)
        entries -= wrong
        entries += ((ids * 4).astype(np.int32) - entries) * (wrong & (self.certainty == 0))
        self.seen[self.at] = entries
        self.older, self.last = self.last, ids
        self.new.append((ids, case))
        self.steps += 1
        if self.steps < self.next_count:
            return False
        came, cases = map(np.concatenate, zip(*self.new))
        self.counts += 16 * np.bincount(came, minlength=self.vocabulary)
        self.cases += np.bincount(cases, minlength=48).reshape(16, 3)
        self.new, self.next_count = [], self.steps + max(1, self.steps // COUNT_STEPS)
        self.share()
        return True


def _shape(n: int) -> tuple[int, int]:
    lanes = max(1, min(MAX_LANES, n // LANE_LENGTH))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One block, coded from a fresh state, with a checksum of its ids and its coded bytes."""
    ids = np.ascontiguousarray(ids, "<u4")
    lanes, steps = _shape(len(ids))
    table = np.zeros(lanes * steps, "<u4")
    table[:len(ids)] = ids
    vocabulary = int(table.max(initial=0)) + 1
    model, parts = Predictor(lanes, vocabulary), []
    for x in table.reshape(lanes, steps).T.astype(np.int64, order="C"):
        right = model.look() == x
        neither = ~(right[0] | right[1])
        case = model.first_case + (~right[0]).view(np.int8) + neither
        share, among = model.case_width.take(case), (x + 1) * neither
        start = model.id_start.take(among)
        start *= share
        start += model.case_start.take(case)
        share *= model.id_width.take(among)
        parts.append((start, share))
        model.learn(x, right, case)
    # The last id is coded first, so that a reader meets the first one first.
    state, words = np.full(lanes, 1 << UNIT_BITS, np.int64), []
    for start, width in reversed(parts):
        full = np.flatnonzero(state >> WORD_BITS >= width)
        passed = state[full]
        words.append(passed.astype("<u4"))
        state[full] = passed >> WORD_BITS
        start += state
        state = (state.view(np.uint64) // width.view(np.uint64)).view(np.int64)
        state *= (1 << UNIT_BITS) - width
        state += start
    body = state.astype("<i8").tobytes() + b"".join(w.tobytes() for w in reversed(words))
    return HEADER.pack(MAGIC, len(ids), vocabulary, crc32(ids.tobytes(), crc32(body)), len(body)) + body


def decode_block(data: bytes) -> np.ndarray:
    """The ids of ``encode_block``; raises ValueError if the block is damaged."""
    magic, n, vocabulary, checksum, size = HEADER.unpack_from(data)
    lanes, steps = _shape(n)
    if magic != MAGIC or len(data) != HEADER.size + size:
        raise ValueError("not a complete block of token ids")
    model, state = Predictor(lanes, vocabulary), np.frombuffer(data, "<i8", lanes, HEADER.size).astype(np.int64)
    # A damaged block may ask for more words than it has; its checksum tells.
    words, at = np.frombuffer(data, "<u4", -1, HEADER.size + 8 * lanes), 0
    table, changed = np.zeros((steps, lanes), "<u4"), True
    for t in range(steps):
        if changed:
            case_at = np.repeat(np.arange(48), model.case_width)
            id_at = np.repeat(np.arange(vocabulary, dtype=np.int32), model.id_width[1:])
        guesses, place = model.look(), state & (1 << UNIT_BITS) - 1
        case = case_at.take((model.first_case // 3 << UNIT_BITS - model.bits) + (place >> model.bits))
        share, came = model.case_width.take(case), case - model.first_case
        place -= model.case_start.take(case)
        # Exact, as both numbers are small.
        x = id_at.take((place / share).astype(np.int64))
        neither = came == 2
        among = (x + 1) * neither
        x = (x * neither + guesses[0] * (came == 0) + guesses[1] * (came == 1)).astype(np.int64)
        place -= share * model.id_start.take(among)
        state >>= UNIT_BITS
        share *= model.id_width.take(among)
        state *= share
        state += place
        short = np.flatnonzero(state < 1 << UNIT_BITS)
        more = words[at:at + len(short)]
        if len(more) < len(short):
            raise ValueError("a block of token ids ends too early")
        state[short] = state[short] << WORD_BITS | more
        at += len(short)
        changed = model.learn(x, guesses == x, case)
        table[t] = x
    ids = table.T.reshape(-1)[:n]
    if crc32(ids.tobytes(), crc32(data[HEADER.size:])) != checksum:
        raise ValueError("checksum of a block of token ids doesn't match")
    return ids

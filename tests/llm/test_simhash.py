import random

import numpy as np
import pytest
import xxhash

from dbvitals.llm import simhash
from dbvitals.llm.components import connected_components


def brute_fingerprint(text: str | None) -> int:
    out, word = [], ""
    for ch in (text or "") + " ":
        if ch in " \t\n\x0b\x0c\r":
            out += [word] if word else []
            word = ""
        else:
            word += ch.lower() if "A" <= ch <= "Z" else ch
    grams = [" ".join(out[i:i + 4]) for i in range(max(1, len(out) - 3))] if out else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: list[int], ids: list, radius: int) -> list:
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(ids[j] for j in range(len(ids)) if group[j] == g) for g in group]


@pytest.mark.parametrize("block", [4096, 8])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "one", "ONE", "Straße ÄÖ x y z", "a b c d " * 20000]
    for _ in range(15):
        base = [rng.choice(words) for _ in range(200)]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(200)] = "X"
            texts.append(" ".join(copy))
        texts.append(texts[-1])
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [(i, t, "clash", 1) for i, t in zip(ids, texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, print string, component_id int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    expected = brute_components(prints, ids, 4)
    assert len(got) == len(ids)
    for i, p, c in zip(ids, prints, expected):
        assert (got[i]["fingerprint"], got[i]["component_id"]) == (f"{p:016x}", c)
    kept = simhash.one_of_each_group(df.union(df.limit(3))).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(expected))


def test_bit_sliced_distances():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 40, np.uint64)
    flips = [base ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, False))) for k in range(8)]
    prints = np.unique(np.concatenate([base, *flips]))
    for radius in (0, 3, 4, 7):
        near = np.unpackbits(simhash.within_radius(prints, radius).view(np.uint8), axis=1, bitorder="little")
        expected = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
        assert (near[:, :len(prints)] == expected).all() and not near[:, len(prints):].any()


def test_distances_beyond_the_radius_are_abandoned(monkeypatch):
    left, still_open = [], simhash._still_open
    monkeypatch.setattr(simhash, "_still_open", lambda *xs: (found := still_open(*xs), left.append(found[0].size))[0])
    prints = np.random.default_rng(3).integers(0, 2**64, 200, np.uint64)
    near = simhash.within_radius(prints, 4)
    assert np.bitwise_count(near).sum() == 200
    assert left[-1] == 0 and len(left) < 8


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    random.Random(2).shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 61)}, 90: 90, 100: 90}


def test_empty_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    df = spark.createDataFrame([(None, "x"), (4, "x"), (None, "y")], schema)
    got = {(r[0], r[2]) for r in simhash.near_duplicates(df).collect()}
    assert got == {(None, 4), (4, 4), (None, None)}
    assert {tuple(r) for r in simhash.one_of_each_group(df).collect()} == {(4, "x"), (None, "y")}


def test_rows_of_one_id_are_documents_of_their_own(spark):
    rows = [(1, "red green blue"), (1, "one two three"), (2, "one two three"), (None, "left right"), (None, "left right")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "one two three"), (1, "red green blue"), (None, "left right")]

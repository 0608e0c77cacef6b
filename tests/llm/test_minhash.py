"""Groups of near duplicates against a comparison of all full shingle sets."""

import random

import numpy as np
import pytest

from dbvitals.llm import minhash


def plain_set(text):
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(ids, sets):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(ids[j] for j in range(len(ids)) if group[j] == g) for g in group]


def corpus(chance):
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "é x y", "a b c d e f g " * 3000]
    passage = " ".join(chance.choices(words, k=60))
    for _ in range(12):
        base = chance.choices(words, k=chance.choice([30, 200, 400]))
        for _ in range(6):
            copy = list(base)
            for _ in range(chance.randrange(5)):
                copy[chance.randrange(len(copy))] = "X"
            texts.append(" ".join(copy))
        texts += [texts[-1], passage + " " + " ".join(chance.choices(words, k=50))]
    return texts


@pytest.mark.parametrize("block", [1024, 4])
def test_same_as_comparing_all_sets(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block * 1024)
    chance = random.Random(block)
    texts = corpus(chance)
    ids = chance.sample(range(1000), len(texts))
    rows = [(i, t, "clash", 1) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, print int").repartition(3)
    sets = [plain_set(t) for t in texts]
    expected = {(i, len(s), c, i == c) for i, s, c in zip(ids, sets, plain_groups(ids, sets))}
    assert {tuple(r) for r in minhash.near_duplicates(docs).collect()} == expected


def test_no_rows_no_ids_and_repeated_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (4, "d e"), (4, "d e"), (None, "d e"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 1, None, True)] * 2 + [(4, 1, 4, True)] * 2 + [(None, 1, 4, False), (None, 0, None, True)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_minhashes_agree_as_often_as_sets_overlap():
    chance = np.random.default_rng(1)
    agreed = []
    for _ in range(300):
        pool = chance.integers(0, 2**63, 230, np.uint64)
        agreed.append(np.mean(minhash.minhashes(pool[:200]) == minhash.minhashes(pool[30:])))
    assert abs(np.mean(agreed) - 170 / 230) < 0.01

import random
from collections import Counter, defaultdict

import pytest

from dbvitals.llm import repeats


@pytest.mark.parametrize("kind", [repeats.BYTES_200, repeats.WORDS_13])
def test_cover_has_every_difference(kind):
    assert {(a - b) % kind.period for a in kind.cover for b in kind.cover} == set(range(kind.period))


def made_up_texts():
    """Invented passages copied between texts at all kinds of offsets, whole copies, and odd texts."""
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) for _ in range(n))
    shared = [words(n) for n in (12, 13, 14, 40, 60, 90)]
    texts = [None, "", " \n", "x" * 199, "y" * 200, "z" * 201, "ab" * 9000, "one two " * 3000, words(70)]
    for _ in range(60):
        texts.append(" ".join(rng.choice([words(rng.randrange(1, 30)), rng.choice(shared)[rng.randrange(9):]]) for _ in range(5)))
    return texts + texts[-8:] + [texts[-1] + "\x0b!"]


def brute_bytes(texts):
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = {k for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for k in range(i, i + 200)}
        yield len(t), len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(t) if k not in gone)


def brute_words(texts, ids):
    first = defaultdict(list)
    split = [t.split() for t in texts]
    for i, t in zip(ids, split):
        for k in range(len(t) - 12):
            first[tuple(t[k:k + 13])].append(i)
    least = {w: min(x) for w, x in first.items()}
    for i, t in zip(ids, split):
        gone = {j for k in range(len(t) - 12) if least[tuple(t[k:k + 13])] < i for j in range(k, k + 13)}
        yield len(t), len(gone), sum(k - 1 not in gone for k in gone), b" ".join(w for k, w in enumerate(t) if k not in gone)


@pytest.mark.parametrize("block", [1, 5000, 4 << 20])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    texts = made_up_texts()
    ids = random.Random(1).sample(range(1000), len(texts))
    df = spark.createDataFrame([(i, t, b"clash") for i, t in zip(ids, texts)], "doc_id long, text string, kept binary")
    raw = [(t or "").encode() for t in texts]
    for kind, expected in ((repeats.BYTES_200, brute_bytes(raw)), (repeats.WORDS_13, brute_words(raw, ids))):
        got = {r["doc_id"]: tuple(r)[1:] for r in repeats.without_repeats(df, kind).collect()}
        assert got == {i: x for i, x in zip(ids, expected)}


def test_empty_table_and_null_ids(spark):
    df = spark.createDataFrame([(None, "w " * 13), (1, "w " * 13), (1, "w " * 13)], "doc_id long, text string")
    for kind in (repeats.BYTES_200, repeats.WORDS_13):
        assert repeats.without_repeats(df.limit(0), kind).count() == 0
    assert sorted(map(str, repeats.without_repeats(df, repeats.WORDS_13).select("doc_id", "n_removed").collect())) == [
        "Row(doc_id=1, n_removed=0)", "Row(doc_id=1, n_removed=0)", "Row(doc_id=None, n_removed=13)"]

"""Cuts, forms and restored texts against plain string slicing."""

import random
from hashlib import sha256

import pytest

from dbvitals.llm.fill_in_middle import RankIndex, fill_in_middle, restored

ODD = [None, "", "x", "é", "<P>", "a <S> b", "has <M>", "P>", "<", "<P<S<M", "\x00", "😀" * 50, "a" * 3000 + "字" * 3000 + "b" * 3000]


def plain_form(doc_id, text):
    text, h = text or "", sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(h[k:k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not text or chance % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return (n, "spm", a, b - a, s + p + m) if order % 100 < 20 else (n, "psm", a, b - a, p + s + m)


def test_forms_and_restored_texts(spark):
    chance = random.Random(3)
    texts = ODD * 4 + ["".join(chance.choices("aé字😀<>PSM \n", k=chance.randrange(60))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle(docs).select("*", restored().alias("back")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: (*plain_form(i, t), t or "") for i, t, _ in rows}
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_no_rows_no_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (5, "again"), (5, "again"), (None, None)], "doc_id long, text string")
    got = [tuple(r) for r in fill_in_middle(docs).select("doc_id", restored()).collect()]
    assert sorted(got, key=str) == sorted([(None, "some text"), (5, "again"), (5, "again"), (None, "")], key=str)
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [t for t in ODD if t])
def test_predicted_offsets_are_exact(text):
    index = RankIndex(text.encode())
    assert [index.offset(k) for k in range(len(text) + 1)] == [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert len(index.starts) < 200 and (text[0] != "a" or len(index.starts) > 2 or len(text) < 100)
